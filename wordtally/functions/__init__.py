"""Column expressions shared by batch queries and streaming jobs."""

from wordtally.functions.records import address, count_line, decode_utf8, encode_utf8
from wordtally.functions.text import tokens, WORD_CHARS
from wordtally.functions.windows import (
    WINDOW_MS,
    epoch_ms,
    sliding_window_ends,
    window_end_ms,
)

__all__ = [
    "WINDOW_MS",
    "WORD_CHARS",
    "address",
    "count_line",
    "decode_utf8",
    "encode_utf8",
    "epoch_ms",
    "sliding_window_ends",
    "tokens",
    "window_end_ms",
]
