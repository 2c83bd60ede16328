"""Epoch-aligned time windows as plain long arithmetic.

A tumbling window is ``[start, start + size)`` with ``start`` a multiple of ``size`` since the
Unix epoch; it is named by its end in epoch milliseconds.  Computing the end with integer
arithmetic (``pmod`` is a floor modulus, so times before 1970 work too) keeps the grouping key a
single BIGINT inside whole-stage codegen, with no window struct and no floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service counts in 10-second windows.
WINDOW_MS = 10_000


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch, rounded down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def window_end_ms(ts: Column | str, size_ms: int = WINDOW_MS) -> Column:
    """End, in epoch milliseconds, of the ``size_ms`` window that contains ``ts``."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(size_ms)) + F.lit(size_ms)


def sliding_window_ends(
    ts: Column | str, size_ms: int = 3 * WINDOW_MS, slide_ms: int = WINDOW_MS
) -> Column:
    """Array of the ends of every ``size_ms`` window, sliding by ``slide_ms``, that holds ``ts``.

    Window starts are multiples of ``slide_ms``; ``size_ms`` must be a multiple of ``slide_ms``,
    so every time lies in exactly ``size_ms / slide_ms`` windows.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    first_end = window_end_ms(ts, slide_ms)
    return F.array(*[first_end + F.lit(i * slide_ms) for i in range(size_ms // slide_ms)])
