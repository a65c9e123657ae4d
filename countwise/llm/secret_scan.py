"""Finding leaked secrets in texts through a trigram index.

Each rule's regex gives a Boolean trigram query. The index posts, for each text hash, the
queried trigrams that the text holds; intersecting the postings leaves the candidates,
and only candidates are searched with the rule's regex. A rule without mandatory trigrams
(bare hexadecimal runs) searches every text. Candidates travel as a Bloom filter of
bounded size, so no text is shuffled; a false candidate just finds nothing.

Edge cases: a null text counts as empty and has no spans; repeated rows and ids are
reported row by row; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.key_filter import flag_members, key_filter
from countwise.llm.tables import read_corpus
from countwise.llm.trigram_query import trigram_query, trigrams_of


class Rule(NamedTuple):
    """A kind of secret: matches of ``regex`` whose ``group`` has at least ``least`` characters."""
    kind: str
    regex: str
    group: int = 0
    least: int = 1


#: Kinds that count into the base digest, in order.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Further token formats, reported beside the base kinds.
MORE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """(text_key, trigram) for each of ``trigrams`` that a text holds in lower case."""
    lower = texts.select("text_key", F.lower("text").alias("lower"))
    held = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams])
    return (lower.select("text_key", held.alias("held"))
            .select("text_key", F.explode(F.array_compact("held")).alias("trigram")))


def _satisfies(query: list, held: Column) -> Column:
    """Whether the set ``held`` satisfies a trigram query."""
    def whole(trigrams: frozenset[str]) -> Column:
        return reduce(and_, [F.array_contains(held, t) for t in sorted(trigrams)])
    return reduce(and_, [reduce(or_, [whole(s) for s in clause]) for clause in query])


def candidate_keys(texts: DataFrame, queries: list) -> DataFrame:
    """Hashes of the texts whose postings satisfy at least one of the queries."""
    held = trigram_postings(texts, trigrams_of(queries)).groupBy("text_key").agg(
        F.collect_set("trigram").alias("held"))
    return held.where(reduce(or_, [_satisfies(q, F.col("held")) for q in queries])).select("text_key")


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches in ``text``: structs of start, order, kind and end, in code points.

    Splitting by the regex gives what lies between matches, so lengths add up to positions.
    """
    regex = F.lit(rule.regex)
    found = F.regexp_extract_all("text", regex, F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.regexp_extract_all("text", regex, F.lit(rule.group)).alias("value"),
                         F.slice(F.split("text", rule.regex, -1), 1, F.size(found)).alias("gap"))
    empty = F.expr("named_struct('at', 0, 'spans', "
                   "cast(array() AS array<struct<start:int,order:int,kind:string,end:int>>))")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(match["value"]) >= rule.least,
                                                F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.regexp_like("text", regex), F.reduce(pairs, empty, step)["spans"]).otherwise(empty["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``secrets`` of every document: its spans by start, then in the order of the rules."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    queries = [trigram_query(rule.regex) for rule in rules]
    none = F.expr("cast(array() AS array<struct<start:int,order:int,kind:string,end:int>>)")
    if any(queries):
        keys = candidate_keys(rows.select("text_key", "text"), [q for q in queries if q])
        rows = flag_members(rows, "text_key", key_filter(keys, "text_key"), "candidate")
    found = [F.when(F.col("candidate"), _spans(rule, i)).otherwise(none) if query else _spans(rule, i)
             for i, (rule, query) in enumerate(zip(rules, queries))]
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document, with a digest of the base kinds."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents"))
    secrets, base = F.col("secrets"), [rule.kind for rule in BASE_RULES]

    def counted(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(_listed(F.filter(secrets, lambda s: s["order"] < len(base))), 256)
    return found.select("doc_id", *map(counted, base), digest.alias("base_sha256"), _listed(secrets).alias("spans"))
