"""Allow and block rules for URLs, matched by the digests of their hosts and path beginnings.

Every URL is spelled out as the expressions that a rule could hold: each parent domain of its host
with each beginning of its path.  Expressions meet rules by a short prefix of their SHA-256 digest;
the whole digest then confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this many rules go to every task (about 20 MB); more are joined by a shuffle.
BROADCAST_RULES = 100_000
#: Parts into which each digest prefix is split where rules are shuffled, as one domain can hold most pages.
PARTS = 32
#: Bytes of a digest that rules and expressions are joined by.
PREFIX_BYTES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _keyed(expressions: DataFrame) -> DataFrame:
    digested = expressions.withColumn("digest", _digest(F.col("expression"))).drop("expression")
    return digested.withColumn("prefix", F.substring("digest", 1, PREFIX_BYTES))


def _rule_table(rules: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """``prefix, known, strength, verdict, rule``; stronger rules compare greater."""
    host = F.translate("host", _UPPER, _LOWER)
    rule = F.concat(host, "path")
    written = rules.select(
        rule.alias("expression"),
        F.struct(F.length(rule).alias("length"), F.length(host).alias("host_length"), (F.col("verdict") == "block").alias("blocks")).alias("strength"),
        "verdict",
        rule.alias("rule"),
    )
    if blocked_words:
        words = rules.sparkSession.createDataFrame([(f"#{w}",) for w in blocked_words], "expression string")
        weakest = F.struct(F.lit(-1).alias("length"), F.lit(-1).alias("host_length"), F.lit(True).alias("blocks"))
        written = written.unionByName(
            words.select("expression", weakest.alias("strength"), F.lit("block").alias("verdict"), F.lit(None).cast("string").alias("rule"))
        )
    return _keyed(written).withColumnRenamed("digest", "known")


def url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    default: str = "allow",
    url: str = "url",
    row_id: str = "page_id",
) -> DataFrame:
    """Judge every URL: one row per input row with ``row_id, host, path, rule, verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits
    its host and all subdomains where the URL's path starts with the rule's.  The longest fitting
    rule wins; of equally long ones that with the longer host, then one that blocks.  Where none
    fits, ``rule`` is null: a host with one of ``blocked_words`` between its dots and hyphens is
    blocked, and any other gets the ``default``.  Null URLs and texts without ``://`` have an empty
    host and path and also get the default.  Repeated rows and null ids are judged like all others.
    """
    lengths, labels = rules.agg(
        F.sort_array(F.collect_set(F.length("path"))), F.max(F.size(F.split("host", r"\.")))
    ).first()
    # One number per distinct rule length, so that a path is cut only where a rule can end.
    cuts = F.array(*map(F.lit, lengths)).cast("array<int>")
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(row_id).alias("id"),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    )
    parts = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))), lambda n: F.array_join(F.slice(parts, -n, n), ".")
    )
    starts = F.transform(F.filter(cuts, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    if blocked_words:
        words = F.array_distinct(F.split("host", r"[.\-]"))
        expressions = F.concat(expressions, F.transform(words, lambda w: F.concat(F.lit("#"), w)))
    spelled = _keyed(rows.select("*", F.explode_outer(expressions).alias("expression")))

    table = _rule_table(rules, blocked_words)
    if table.count() <= BROADCAST_RULES:
        met = spelled.join(F.broadcast(table), "prefix", "left")
    else:
        copies = table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        met = spelled.withColumn("part", (F.col("row") % PARTS).cast("int")).join(copies, ["prefix", "part"], "left")
    confirmed = F.when(F.col("digest") == F.col("known"), F.struct("strength", "verdict", "rule"))
    judged = met.groupBy("row", "id", "host", "path").agg(F.max(confirmed).alias("best"))
    return judged.select(
        F.col("id").alias(row_id), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
