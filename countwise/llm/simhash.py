"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint sums up the hashes of its word shingles; texts whose fingerprints
differ in few bits are linked, and linked texts form components.

Links are found exactly. Fingerprints within ``radius`` bits agree in at least one of
``radius + 1`` blocks of bits, so only fingerprints sharing a block are compared. Those
are cut into tiles of similar population count. Tile pairs whose population counts differ
by more than the radius are skipped, and the others are compared with exclusive-or and bit
counts. A large group is many tiles, so no task holds it whole, and each tile pair reports
a spanning forest of its links, not every pair.

Edge cases: a null text counts as empty; a text without words has fingerprint zero and is
linked like any other; a null id is no component's smallest id while another id is known;
repeated rows are reported row by row; an empty table gives an empty result; other columns
play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.components import connected_components
from countwise.llm.tables import read_corpus, settled

#: Fingerprints in a tile, on average, when a group needs more than one.
TILE = 1024
#: Shingles whose bits are unpacked at once, which bounds the memory a long text takes.
CHUNK = 1 << 16


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint: each bit is 1 if over half of the shingle hashes have it."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, CHUNK):
        stop = min(start + CHUNK, last)
        parts = [words[start + k:stop + k] for k in range(shingle_words)] if last > 1 else [[w] for w in words]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*parts))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, bits): each document's id, text hash and fingerprint as a long."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                            bits(text).alias("bits"))


def _spanning_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix ``near`` connects: every value to its component's first."""
    none = len(left)
    of_left = np.where(near.any(1), np.arange(none), none)
    while True:
        of_right = np.where(near, of_left[:, None], none).min(0)
        again = np.minimum(of_left, np.where(near, of_right[None, :], none).min(1))
        if (again == of_left).all():
            break
        of_left = again
    rows, columns = of_left < none, of_right < none
    return (np.concatenate([left[rows], right[columns]]),
            np.concatenate([left[of_left[rows]], left[of_right[columns]]]))


def _tiles(distinct: DataFrame, radius: int) -> DataFrame:
    """Fingerprints sharing a block of bits, in tiles of similar population count."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.expr(
        f"shiftrightunsigned(shiftleft(bits, {64 - high}), {64 - high + low})").alias("part"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    keyed = distinct.select("bits", F.explode(blocks).alias("key")).select(
        "bits", "key.*", F.floor(F.bit_count("bits") / (radius + 1)).alias("band"))
    bands = keyed.groupBy("block", "part", "band").count()
    # Only blocks that several fingerprints share need comparing.
    shared = bands.groupBy("block", "part").agg(F.sum("count").alias("sharing")).where("sharing > 1")
    bands = bands.join(shared, ["block", "part"]).select(
        "block", "part", "band", F.ceil(F.col("count") / TILE).alias("tiles"))
    return (keyed.join(bands, ["block", "part", "band"])
            .withColumn("tile", F.pmod(F.xxhash64("bits"), F.col("tiles")))
            .groupBy("block", "part", "band", "tile")
            .agg(F.collect_list("bits").alias("fingerprints"), F.min(F.bit_count("bits")).alias("least"),
                 F.max(F.bit_count("bits")).alias("most")))


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints (``bits``, distinct) within ``radius`` bits."""
    tiles = settled(_tiles(distinct, radius))
    pairs = tiles.alias("x").join(tiles.alias("y"), F.expr(
        "x.block = y.block AND x.part = y.part AND (x.band, x.tile) <= (y.band, y.tile)"
        f" AND x.least - y.most <= {radius} AND y.least - x.most <= {radius}"
        " AND NOT (size(x.fingerprints) = 1 AND x.band = y.band AND x.tile = y.tile)"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for x, y in zip(frame["x"], frame["y"]):
                differing = x.view(np.uint64)[:, None] ^ y.view(np.uint64)[None, :]  # signed counts drop the sign bit
                near = np.bitwise_count(differing) <= radius
                found.append(_spanning_links(near, x, y))
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"a": a, "b": b})[a != b].drop_duplicates()

    return pairs.select(F.col("x.fingerprints").alias("x"), F.col("y.fingerprints").alias("y")) \
        .mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, text_key, fingerprint (16 hexadecimal digits) and component_id of every document.

    ``component_id`` is the smallest doc_id among all documents reachable over links.
    """
    marked = settled(fingerprints(documents, shingle_words, id_col, text_col))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), radius))
    nodes = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    firsts = nodes.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    members = nodes.join(firsts, F.col("root") == F.col("of")).select(F.col("bits").alias("of_bits"), "component_id")
    return marked.join(members, F.col("bits") == F.col("of_bits")).select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents that stay, with all columns: of each component the one with the smallest id.

    Rows that repeat both id and text count as one document; drop exact duplicates first.
    """
    found = near_duplicates(documents, shingle_words, radius, id_col, text_col)
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    stays = (found.withColumn("group", F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint")))
             .groupBy("group").agg(F.min(first).alias("first")).select("first.doc_id", "first.text_key"))
    rows = documents.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key"))
    return rows.join(stays, F.expr("key = text_key AND id <=> doc_id"), "left_semi").select("document.*")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and components of the whole documents table."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents")).drop("text_key")
