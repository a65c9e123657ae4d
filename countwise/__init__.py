"""countwise: keyed counting, lookups, batch joins and replay-safe totals on Spark.

Every job is a plain function over DataFrames. Batch jobs read Parquet tables and
let Catalyst plan the work; stream jobs use Structured Streaming with
checkpointed progress and idempotent per-epoch writes, so a restarted query
neither loses nor repeats rows.
"""

__version__ = "0.1.0"
