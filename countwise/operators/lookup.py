"""Requests answered against word totals: per-token lookups, JSON responses,
full scans, and lookups as of each request's time.

Requests are rows ``(request_id, function, args, asked_at)``; ``function`` is
``words`` (look up the words of ``args``) or ``scan`` (list every total).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.text import tap_line, tokens
from countwise.operators.counts import spread
from countwise.operators.prefix import running_sum
from countwise.sources.feeds import order_buckets

# Scan requests are answered by tagging every stored total with the ids of the
# scans; ids are gathered this many at a time.
SCAN_IDS_PER_PASS = 10_000

# Text whose tokens one task sorts, and text of one time bucket.
TASK_TEXT, BUCKET_TEXT = 4 << 20, 16 << 20
# Asked words that are sent to every task, in bytes; more of them are not worth a filter.
ASKED_BYTES = 4 << 20


def request_tokens(requests: DataFrame, outer: bool = False) -> DataFrame:
    """(request_id, args, index, word) for every token of every 'words' request.

    With ``outer`` a request without tokens keeps one row with null index and word.
    """
    words = requests.where(F.col("function") == "words").select("request_id", "args")
    explode = F.posexplode_outer if outer else F.posexplode
    return (words.select("request_id", "args", explode(tokens("args")).alias("index", "word"))
            .withColumn("index", F.col("index").cast("int")))


def state_lookup(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """(request_id, index, word, count) per request token; count is null for an
    unknown word, and a word asked twice is answered twice.

    Hits are found with an inner join first, which may broadcast either side,
    then attached to the (small) token table by (request_id, index).
    """
    toks = request_tokens(requests).select("request_id", "index", "word")
    hits = toks.join(totals.select("word", "count"), "word").select("request_id", "index", "count")
    return toks.join(hits, ["request_id", "index"], "left").select("request_id", "index", "word", "count")


def lookup_responses(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """(request_id, args, response): one row per 'words' request, ``response``
    a compact JSON array of ``[args, word, count]`` per token whose word has a
    total, in token order; ``[]`` when nothing matches.

    A request's hits are gathered into one array; its size is bounded by the
    request's own text. Counts go through VARIANT so the JSON keeps them as numbers.
    """
    words = requests.where(F.col("function") == "words").select("request_id", "args")
    toks = request_tokens(requests)
    hits = (toks.join(totals.select("word", "count"), "word")
            .groupBy("request_id")
            .agg(F.sort_array(F.collect_list(F.struct("index", "word", "count"))).alias("hits")))
    as_json = F.to_json(F.transform(
        "hits", lambda h: F.array(F.col("args").cast("variant"), h["word"].cast("variant"),
                                  h["count"].cast("variant"))))
    return (words.join(hits, "request_id", "left")
            .select("request_id", "args",
                    F.when(F.col("hits").isNull(), F.lit("[]")).otherwise(as_json).alias("response")))


def lookup_misses(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """(request_id, tokens, unknown) per 'words' request: how many tokens it
    asked and how many have no stored total."""
    words = requests.where(F.col("function") == "words").select("request_id")
    answered = state_lookup(requests, totals).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count(F.when(F.col("count").isNull(), 1)).alias("unknown"))
    return (words.join(answered, "request_id", "left")
            .select("request_id", F.coalesce("tokens", F.lit(0)).alias("tokens"),
                    F.coalesce("unknown", F.lit(0)).alias("unknown")))


def state_scan(requests: DataFrame, totals: DataFrame, keep_args: bool = False) -> DataFrame:
    """(request_id, [args,] word, count): every stored total for every 'scan' request.

    The result is inherently scans x words. Scan ids are tagged onto the totals
    with ``explode``, so the totals are read once per ``SCAN_IDS_PER_PASS``
    scans and never shuffled; only the scan ids reach the driver.
    """
    scans = requests.where(F.col("function") == "scan").select("request_id", "args")
    ids = [(r.request_id, r.args) for r in scans.collect()]
    cols = ["request_id", "args", "word", "count"] if keep_args else ["request_id", "word", "count"]
    passes = []
    for start in range(0, len(ids), SCAN_IDS_PER_PASS):
        chunk = ids[start:start + SCAN_IDS_PER_PASS]
        tags = F.array(*[F.struct(F.lit(i).cast("bigint").alias("request_id"),
                                  F.lit(a).cast("string").alias("args")) for i, a in chunk])
        passes.append(totals.select(F.explode(tags).alias("_scan"), "word", "count")
                      .select("_scan.request_id", "_scan.args", "word", "count").select(*cols))
    if not passes:
        empty = totals.select(F.lit(None).cast("bigint").alias("request_id"),
                              F.lit(None).cast("string").alias("args"), "word", "count")
        return empty.where(F.lit(False)).select(*cols)
    out = passes[0]
    for p in passes[1:]:
        out = out.unionByName(p)
    return out


def scan_answers(requests: DataFrame, totals: DataFrame, version: int) -> DataFrame:
    """(request_id, args, version, words, tokens) per 'scan' request: which stored version of
    the totals answers it, and how much that holds.

    ``totals`` is that version. Its words are not repeated for each request, so the result
    grows with the requests alone.
    """
    size = totals.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("count"), F.lit(0)).alias("tokens")).first()
    return requests.where(F.col("function") == "scan").select(
        "request_id", "args", F.lit(version).cast("bigint").alias("version"),
        F.lit(size.words).cast("bigint").alias("words"), F.lit(size.tokens).cast("bigint").alias("tokens"))


def dump_rows(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Scan results with the copy fields ``wrd``/``sum`` and a printed tap line."""
    scanned = state_scan(requests, totals, keep_args=True)
    return scanned.select("request_id", "args", "word", "count",
                          F.col("word").alias("wrd"), F.col("count").alias("sum"),
                          tap_line(["word", "count"]).alias("tap"))


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp")).alias("_tm")


def _parts(lines: DataFrame, size: int) -> int:
    """Parts of about ``size`` bytes of text, at least as many as there are shuffle partitions."""
    text = lines.agg(F.sum(F.octet_length("sentence"))).first()[0] or 0
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), text // size + 1)


def lookup_at_time(requests: DataFrame, lines: DataFrame,
                   buckets: int | None = None) -> DataFrame:
    """(request_id, index, word, count) per token of each 'words' request, count
    being the word's tokens in lines emitted at or before the request time
    (null if none).

    Tokens of the lines are merged with the request tokens into one time line per
    word, and a running sum in (time, data-before-request) order gives each request
    its count. The time line is split into time buckets so a frequent word is summed in
    parallel. Tasks and buckets grow in number with the text, not in size.
    """
    toks = request_tokens(requests).join(
        requests.select("request_id", "asked_at"), "request_id")
    data = spread(lines.select("emitted_at", "sentence")).select(
        "emitted_at", F.explode(tokens("sentence")).alias("word"))
    asked = request_tokens(requests).select("word").distinct()
    if (asked.agg(F.sum(F.octet_length("word") + 16)).first()[0] or 0) <= ASKED_BYTES:
        data = data.join(F.broadcast(asked), "word", "left_semi")
    events = (data.select("word", _micros("emitted_at"), F.lit(0).alias("kind"),
                          F.lit(None).cast("bigint").alias("request_id"),
                          F.lit(None).cast("int").alias("index"))
              .unionByName(toks.select("word", _micros("asked_at"), F.lit(1).alias("kind"), "request_id", "index")))
    tagged = order_buckets(events, "_tm", buckets or _parts(lines, BUCKET_TEXT),
                           bounds_from=lines.select(_micros("emitted_at")))
    summed = running_sum(tagged, ["word"], ["_tm", "kind"], (1 - F.col("kind")).cast("bigint"), "_upto",
                         "_bucket", partitions=_parts(lines, TASK_TEXT))
    return (summed.where(F.col("kind") == 1)
            .select("request_id", "index", "word",
                    F.when(F.col("_upto") > 0, F.col("_upto")).cast("bigint").alias("count")))


def received_lines(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """``lines`` (ordinal, emitted_at, sentence) with ``received_at``: a line that comes late is
    received with the newest line before it in feed order."""
    tagged = order_buckets(lines.select("ordinal", "emitted_at", "sentence"), "ordinal",
                           buckets or _parts(lines, BUCKET_TEXT))
    return running_sum(tagged, [], ["ordinal"], "emitted_at", "received_at", "_bucket", agg="max",
                       partitions=_parts(lines, BUCKET_TEXT)).drop("_bucket")


def late_answer_corrections(requests: DataFrame, lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """(request_id, index, word, answered, corrected) per request token whose count was too low
    when it was asked, because lines emitted by then had not been received yet."""
    received = received_lines(lines, buckets).select(F.col("received_at").alias("emitted_at"), "sentence")
    count = F.coalesce("count", F.lit(0))
    answered = lookup_at_time(requests, received, buckets).select("request_id", "index", count.alias("answered"))
    corrected = lookup_at_time(requests, lines, buckets).select("request_id", "index", "word", count.alias("corrected"))
    return (corrected.join(answered, ["request_id", "index"]).where(F.col("answered") != F.col("corrected"))
            .select("request_id", "index", "word", "answered", "corrected"))
