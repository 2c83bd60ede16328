"""The tokenizer: how a message value becomes words.

A value is lower-cased (Unicode full default case mapping, which Spark's ``lower`` applies),
then split at every run of characters other than ASCII letters, digits and underscore, and
trailing empty pieces are dropped.  This is the one-argument ``String.split`` on ``\\W+``:

* an empty value gives one empty word;
* a value of separators only gives no words;
* a value that starts with separators and then holds a word gives a leading empty word;
* ``don't`` gives ``don``, ``t``; ``Café`` gives ``caf``; ``a_b 3.14`` gives ``a_b``, ``3``, ``14``;
* a NULL value gives no words.

Spark's ``split`` keeps trailing empty pieces, so the expression is built from
``regexp_extract_all`` instead, plus the one leading empty word where it applies.  It stays a
plain Catalyst expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up words; everything else separates them.
WORD_CHARS = "A-Za-z0-9_"

_WORD_RUN = f"[{WORD_CHARS}]+"
_LEADING_SEPARATOR_THEN_WORD = f"^[^{WORD_CHARS}]+[{WORD_CHARS}]"


def tokens(value: Column | str) -> Column:
    """Array of the words of ``value`` in order; NULL for a NULL value.

    Pass the result straight to ``explode`` / ``posexplode`` rather than naming it first, so
    the regular expressions appear once in the optimized plan.
    """
    value = F.col(value) if isinstance(value, str) else value
    low = F.lower(value)
    leading = F.when(
        (low == F.lit("")) | low.rlike(_LEADING_SEPARATOR_THEN_WORD),
        F.array(F.lit("")),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(leading, F.regexp_extract_all(low, F.lit(_WORD_RUN), F.lit(0)))
