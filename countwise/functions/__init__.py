"""Column expressions shared by the jobs: tokenizing, decoding and line formats."""

from countwise.functions.text import (
    RECORD_SEP,
    decode_utf8,
    kv_line,
    tap_line,
    tokens,
)

__all__ = ["RECORD_SEP", "decode_utf8", "kv_line", "tap_line", "tokens"]
