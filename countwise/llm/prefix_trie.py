"""The tree of conversation beginnings: which conversations share their first turns.

Conversations often branch off from another one: they take over its first turns and go
on by themselves. Such branches are never written out. Every turn stays where it is
stored, and each conversation's beginnings get fingerprints from a hash that can be
composed: the fingerprint of "a, then b" follows from those of a and b. So the fingerprint
of a branch's beginning combines the one of the base's head with the one of its own turns.

Beginnings with equal fingerprints form a node. A node is keyed by its parent and the
stored turn that it adds as well, and the fingerprints are checked to tell all nodes apart;
if two clash, everything is done again with another hash.

Edge cases: turns are ordered by their number, a null one first, then by role, then by
content hash; a null role or text counts as empty; turns without a conversation id are
left out; repeated rows are turns of their own; a conversation without turns belongs to
the root alone; an empty table gives an empty result; other columns play no part. Texts of
any length are hashed where they are read. A conversation may hold any share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm.hot_keys import join_groups
from countwise.llm.tables import settled

#: A prime just below 2^125; fingerprints are numbers below it, kept in 16 bytes.
MODULUS = 2**125 - 9
NOTHING = bytes(16)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Depths summed in one window, and ids hashed at a time.
DEPTHS_AT_ONCE = 4096
IDS_AT_ONCE = 1000

TURNS_DDL = "conv_id long, part int, nth long, before binary, after binary, content binary, words long"
ROW = ["conv_id", "depth", "parent", "node", "content", "words"]


# ---------------------------------------------------------------- fingerprints

def _number(fingerprint: bytes | None) -> int:
    return int.from_bytes(fingerprint or NOTHING)


def _then(before: int, turns: int, after: int, factor: int) -> int:
    """The fingerprint of a sequence ``before`` followed by ``turns`` turns with the one ``after``."""
    return (before * pow(factor, turns, MODULUS) + after) % MODULUS


def _fold_turns(turns: DataFrame, factor: int) -> DataFrame:
    """Number the turns of each conversation and give every beginning its fingerprint.

    ``turns`` is sorted within partitions. A partition starts counting anew, so
    :func:`_joined_pieces` completes conversations that lie in several.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, nth, fingerprint = None, 0, 0
        for batch in batches:
            numbers, before, after = [], [], []
            for conv_id, content in zip(batch["conv_id"].tolist(), batch["content"]):
                if conv_id != conversation:
                    conversation, nth, fingerprint = conv_id, 0, 0
                before.append(fingerprint.to_bytes(16))
                nth, fingerprint = nth + 1, _then(fingerprint, 1, int.from_bytes(content), factor)
                numbers.append(nth)
                after.append(fingerprint.to_bytes(16))
            yield batch.assign(nth=numbers, before=before, after=after)[
                ["conv_id", "part", "nth", "before", "after", "content", "words"]]

    return settled(turns.mapInPandas(fold, TURNS_DDL))


def _joined_pieces(turns: DataFrame, factor: int) -> DataFrame:
    """``turns`` numbered and fingerprinted across partitions.

    Each border between two partitions cuts one conversation at most, so the pieces of cut
    conversations, which are put together here, are at most two per partition.
    """
    pieces = turns.groupBy("conv_id", "part").agg(F.max("nth").alias("turns"), F.max_by("after", "nth").alias("last"))
    pieces = pieces.withColumn("pieces", F.count(F.lit(1)).over(Window.partitionBy("conv_id"))).where("pieces > 1")
    starts, conversation, nth, fingerprint = [], None, 0, 0
    for piece in sorted(pieces.collect()):
        if piece.conv_id != conversation:
            conversation, nth, fingerprint = piece.conv_id, 0, 0
        starts.append((piece.conv_id, piece.part, nth, fingerprint.to_bytes(16)))
        nth, fingerprint = nth + piece.turns, _then(fingerprint, piece.turns, _number(piece.last), factor)
    if not starts:
        return turns.withColumnRenamed("nth", "position").drop("part")
    earlier = turns.sparkSession.createDataFrame(starts, "conv_id long, part int, earlier long, start binary")
    joined = turns.join(F.broadcast(earlier), ["conv_id", "part"], "left")
    follow = _following(factor)(F.col("start"), F.lit(NOTHING), F.col("nth"), F.col("before"), F.col("after"))
    return settled(joined.withColumn("full", follow).select(
        "conv_id", (F.col("nth") + F.coalesce("earlier", F.lit(0))).alias("position"),
        F.col("full.parent").alias("before"), F.col("full.node").alias("after"), "content", "words"))


def _following(factor: int):
    """A function giving turns another head: fingerprints before and after each turn.

    Its arguments are the new head, the old head, the turns since that head (this one
    included), and the fingerprints before and after the turn under the old head.
    """
    @F.pandas_udf("parent binary, node binary")
    def follow(head: pd.Series, old: pd.Series, turns: pd.Series, before: pd.Series, after: pd.Series) -> pd.DataFrame:
        rows = []
        for new, replaced, n, *old_ones in zip(head, old, turns.tolist(), before, after):
            change = (_number(new) - _number(replaced)) % MODULUS
            rows.append([_then(change, n - 1 + i, _number(old_one), factor).to_bytes(16)
                         for i, old_one in enumerate(old_ones)] if change else old_ones)
        return pd.DataFrame(rows, columns=["parent", "node"])

    return follow


# ---------------------------------------------------------------- beginnings

def ordered_turns(conversations: DataFrame, factor: int) -> DataFrame:
    """Every turn with its position, its word count and the fingerprints before and after it."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    # The role's length keeps "ab" + "c" apart from "a" + "bc".
    content = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role).cast("string"), F.concat(role, text)), 256))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), content.alias("content"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "content"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    turns = turns.select("conv_id", F.spark_partition_id().alias("part"), "content", "words")
    return _joined_pieces(_fold_turns(turns, factor), factor)


def beginnings(turns: DataFrame, branches: DataFrame, factor: int) -> DataFrame:
    """Every beginning of every conversation: depth, its node, the node before it, the turn it adds."""
    own = turns.groupBy("conv_id").agg(F.max("position").alias("turns"))
    plan = settled(own.join(branches, "conv_id", "full").select(
        "conv_id", "base_id", F.coalesce("head", F.lit(0)).alias("head"), F.coalesce("turns", F.lit(0)).alias("turns")))
    taken = plan.select("conv_id", "base_id", "head").join(
        turns.withColumnRenamed("conv_id", "__base"), F.expr("base_id = __base AND position <= head"))
    taken = settled(taken.select("conv_id", F.col("position").alias("depth"), F.col("before").alias("parent"),
                                 F.col("after").alias("node"), "content", "words"))
    heads = taken.groupBy("conv_id").agg(F.max("depth").alias("taken"), F.max_by("node", "depth").alias("new"))
    replaced = turns.join(plan, "conv_id").where("position = head").select("conv_id", F.col("after").alias("old"))
    changes = settled(plan.where("turns > head").join(heads, "conv_id", "left").join(replaced, "conv_id", "left")
                      .withColumnRenamed("conv_id", "__conv"))
    kept = join_groups(turns, "conv_id", changes, "__conv", "turns").where("position > head")
    since = F.col("position") - F.col("head")
    follow = _following(factor)(F.col("new"), F.col("old"), since, F.col("before"), F.col("after"))
    kept = kept.withColumn("full", follow).select(
        "conv_id", (F.coalesce("taken", F.lit(0)) + since).alias("depth"), F.col("full.parent").alias("parent"),
        F.col("full.node").alias("node"), "content", "words")
    roots = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
                        F.lit(NOTHING).alias("node"), F.lit(None).cast("binary").alias("content"),
                        F.lit(0).cast("long").alias("words"))
    return settled(roots.unionByName(taken).unionByName(kept))


# ---------------------------------------------------------------- nodes

def _totals_below(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node, the leaves and saved words of its whole subtree.

    Each node is credited to its smallest conversation. A subtree's nodes are then the
    ones credited to its members at this depth or deeper, so one sum from the end of each
    conversation backwards and one sum per node are enough, however deep the tree is.
    """
    credits = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    block = F.floor(F.col("depth") / DEPTHS_AT_ONCE)
    rows = rows.select("conv_id", "depth", "node").join(credits, ["conv_id", "depth"], "left") \
        .withColumn("block", block)
    within = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(name).alias(name) for name in ("leaves", "saved")])
    blocks = blocks.select("conv_id", "block", *[F.sum(name).over(later).alias(f"later_{name}")
                                                 for name in ("leaves", "saved")])
    summed = rows.select("conv_id", "block", "node", *[F.sum(name).over(within).alias(name)
                                                       for name in ("leaves", "saved")]).join(blocks, ["conv_id", "block"])
    return summed.groupBy("node").agg(*[
        (F.coalesce(F.sum(name), F.lit(0)) + F.coalesce(F.sum(f"later_{name}"), F.lit(0))).alias(total)
        for name, total in (("leaves", "n_leaves"), ("saved", "saved_tokens"))])


def _hashes_of_ends(rows: DataFrame) -> DataFrame:
    """Per node, the hash of the ids of conversations that end there, ascending, joined by commas.

    Ids are joined in short pieces where they are sorted; only the hash of one node's
    pieces, which can't be split, runs in one task, a piece at a time.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), IDS_AT_ONCE):
                ids = batch[start:start + IDS_AT_ONCE].groupby("node", sort=False)["conv_id"]
                yield ids.agg(first="min", ids=lambda own: ",".join(map(str, own.tolist()))).reset_index()

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"], batch["ids"]):
                if own == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")
    joined = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(pieces, "node binary, first long, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(hashes, "node binary, ends_sha256 string"))


def _distinct_nodes(conversations: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All beginnings and the nodes they form, under a hash that tells the nodes apart."""
    for attempt in count():
        factor = int.from_bytes(hashlib.sha256(b"turn %d" % attempt).digest()) % MODULUS
        rows = beginnings(ordered_turns(conversations, factor), branches, factor)
        nodes = settled(rows.groupBy("node", "parent", "content", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")))
        if nodes.groupBy("node").count().where("count > 1").isEmpty():
            return rows, nodes


def prefix_trie(conversations: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``conversations`` holds turns (conv_id, turn, role, text). A row (conv_id, base_id,
    head) of ``branches`` says that a conversation takes the first ``head`` turns of
    another one in place of as many of its own. Conversations are named by ids; a node
    and its parent go by the smallest one that starts with them. ``saved_tokens`` counts
    the words that need not be read again if each node is read once.
    """
    if branches is None:
        branches = conversations.sparkSession.createDataFrame([], "conv_id long, base_id long, head int")
    rows, nodes = _distinct_nodes(conversations, branches)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = settled(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("__parent"), F.col("n_children").alias("__n"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    named = join_groups(nodes.where("parent IS NOT NULL"), "parent", parents, "__parent", "__n").unionByName(
        nodes.where("parent IS NULL"), allowMissingColumns=True)
    return (named.join(_totals_below(rows, nodes), "node").join(_hashes_of_ends(rows), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
