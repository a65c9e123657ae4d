"""SQL fragments for the DuckDB statements that test the jobs."""

# DuckDB form of the ASCII-space tokenizer. ``rtrim`` needs its second
# argument, since the one-argument form strips more than U+0020.
DUCKDB_TOKENS = ("(CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim({c}, ' '), ' ') END)")

# DuckDB form of the fixed batches of three in ordinal order.
DUCKDB_BATCHES_OF_THREE = """
SELECT *, ((row_number() OVER (ORDER BY ordinal) - 1) // 3 + 1)::BIGINT AS batch_id
FROM sentence_lines
"""


def duck_tokens(column: str) -> str:
    return DUCKDB_TOKENS.format(c=column)
