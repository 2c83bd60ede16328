"""Word and message counts per window, per key, per batch and over whole topics.

Every count here is ``groupBy(...).count()`` over exploded tokens: Spark plans a partial
aggregate before the shuffle (map-side combine), so a word that occurs a billion times crosses the
network once per map task, and a hot message key is spread by word.  Window ends are BIGINT
columns computed inline, keeping the whole pipeline in one whole-stage-codegen span up to the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.functions.records import count_line
from wordtally.functions.text import tokens
from wordtally.functions.windows import WINDOW_MS, sliding_window_ends, window_end_ms
from wordtally.operators.messages import DEALT_BY
from wordtally.operators.ranges import integer_grid

#: Time whose windows one task counts together, where windows draw on those before them.
STRETCH_MS = 12 * WINDOW_MS


def _stretch(window_end: Column) -> Column:
    return window_end - F.pmod(window_end, F.lit(STRETCH_MS))


def deal_by_stretch(messages: DataFrame, by: Sequence[str], windows_after: int, tasks: int) -> DataFrame:
    """The messages of each group and ``stretch`` of time in one task, where all its windows can be counted.

    A message also counts for ``windows_after`` windows after its own.  If those lie in the next
    stretch it goes there as well.  Counts by ``by`` and ``stretch`` need no further shuffle; keep
    each stretch's own windows with :func:`own_windows`.
    """
    ends = [window_end_ms("ts") + i * WINDOW_MS for i in range(windows_after + 1)]
    stretches = F.array_distinct(F.array(*map(_stretch, ends)))
    return messages.select("*", F.explode(stretches).alias("stretch")).repartition(tasks, *by, "stretch")


def own_windows(counts: DataFrame) -> DataFrame:
    """Only the windows that end in the row's ``stretch``: the others lack some of their messages."""
    return counts.where(F.col("stretch") == _stretch(F.col("window_end_ms"))).drop("stretch")


def sliding_word_counts_by_stretch(dealt: DataFrame, by: Sequence[str] = (), steps: int = 3) -> DataFrame:
    """``by..., window_end_ms, word, count`` over windows of ``steps`` times 10 seconds, sliding by 10 seconds.

    ``dealt`` comes from :func:`deal_by_stretch` with ``steps - 1`` windows after.  A word takes one row
    per stretch while it is counted, with a number for each window, so a task holds little.
    """
    slot = ((window_end_ms("ts") - F.col("stretch")) / WINDOW_MS).cast("int")
    words = dealt.select(*by, "stretch", slot.alias("slot"), F.explode(tokens(F.col("value"))).alias("word"))
    slots = range(STRETCH_MS // WINDOW_MS)
    counted = words.groupBy(*by, "stretch", "word").agg(
        *[F.count_if(F.col("slot").between(i - steps + 1, i)).alias(f"count_{i}") for i in slots]
    )
    windows = [
        F.struct((F.col("stretch") + i * WINDOW_MS).alias("window_end_ms"), F.col(f"count_{i}").alias("count")) for i in slots
    ]
    found = counted.select(*by, "word", F.inline(F.array(*windows))).where("count > 0")
    return found.select(*by, "window_end_ms", "word", "count")


def tokenize_values(messages: DataFrame) -> DataFrame:
    """One row per word occurrence: ``topic, partition, offset, position, word``."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.posexplode(tokens(F.col("value"))).alias("position", "word"),
    )


def unit_counts(messages: DataFrame) -> DataFrame:
    """Every word occurrence with weight one: ``word, count``."""
    return messages.select(F.explode(tokens(F.col("value"))).alias("word")).select(
        "word", F.lit(1).cast("bigint").alias("count")
    )


def count_rows(rows: DataFrame, by: Sequence[str], tasks: int | None = None) -> DataFrame:
    """``by..., count``: how many rows each group has.

    With ``tasks``, the rows of neighbouring messages (equal in ``DEALT_BY``) are counted where they
    lie, and that many tasks add the counts up.  If it grows with the table, a task's memory doesn't.
    """
    count = F.count(F.lit(1)).alias("count")
    if not tasks:
        return rows.groupBy(*by).agg(count)
    near = rows.groupBy(*dict.fromkeys((*DEALT_BY, *by))).agg(count)
    return near.repartition(tasks, *by).groupBy(*by).agg(F.sum("count").alias("count"))


def count_words(messages: DataFrame, by: Sequence[str], tasks: int | None = None) -> DataFrame:
    """``by..., word, count``: tokens of each message's ``value`` counted per group and word.

    ``tasks`` is that of :func:`count_rows`.
    """
    columns = dict.fromkeys((*DEALT_BY, *by)) if tasks else by
    exploded = messages.select(*columns, F.explode(tokens(F.col("value"))).alias("word"))
    return count_rows(exploded, [*by, "word"], tasks)


def window_word_counts(messages: DataFrame, by: Sequence[str] = ("topic",), tasks: int | None = None) -> DataFrame:
    """``by..., window_end_ms, word, count`` over 10-second epoch-aligned windows of ``ts``."""
    columns = dict.fromkeys((*DEALT_BY, *by)) if tasks else by
    return count_words(
        messages.select(*columns, window_end_ms("ts").alias("window_end_ms"), "value"),
        [*by, "window_end_ms"],
        tasks,
    )


def sliding_word_counts(
    messages: DataFrame,
    by: Sequence[str] = ("topic",),
    size_ms: int = 3 * WINDOW_MS,
    slide_ms: int = WINDOW_MS,
) -> DataFrame:
    """Word counts over ``size_ms`` windows sliding by ``slide_ms``; each window counted afresh.

    Tokens are first counted per slide-sized window (partial and final aggregate), then each of
    those counts is added into the ``size_ms / slide_ms`` windows that contain it.  The second
    aggregate works on distinct (slide, word) rows rather than on every token, and nothing is
    ever subtracted.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per_slide = count_words(
        messages.select(*by, window_end_ms("ts", slide_ms).alias("slide_end_ms"), "value"),
        [*by, "slide_end_ms"],
    )
    ends = F.array(
        *[F.col("slide_end_ms") + F.lit(i * slide_ms) for i in range(size_ms // slide_ms)]
    )
    return (
        per_slide.select(*by, F.explode(ends).alias("window_end_ms"), "word", "count")
        .groupBy(*by, "window_end_ms", "word")
        .agg(F.sum("count").alias("count"))
    )


def sliding_word_counts_by_token(
    messages: DataFrame,
    by: Sequence[str] = ("topic",),
    size_ms: int = 3 * WINDOW_MS,
    slide_ms: int = WINDOW_MS,
) -> DataFrame:
    """The same counts as :func:`sliding_word_counts` in one aggregate over every token's windows."""
    exploded = messages.select(
        *by,
        F.explode(sliding_window_ends("ts", size_ms, slide_ms)).alias("window_end_ms"),
        "value",
    )
    return count_words(exploded, [*by, "window_end_ms"])


def window_message_counts(messages: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """``by..., window_end_ms, count`` for occupied windows only."""
    return messages.groupBy(*by, window_end_ms("ts").alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("count")
    )


def fill_window_gaps(
    counts: DataFrame,
    by: Sequence[str] = ("topic",),
    step_ms: int = WINDOW_MS,
    chunk: int = 4096,
) -> DataFrame:
    """Add a zero row for every empty window between each group's first and last window.

    The windows of each group's span are generated in chunks of ``chunk`` windows, and each chunk
    is expanded in its own task, so a long span never becomes one huge row or one huge task.
    ``counts`` is ``by..., window_end_ms, count`` with one row per occupied window.
    """
    spans = counts.groupBy(*by).agg(
        F.min("window_end_ms").alias("lo"), F.max("window_end_ms").alias("hi")
    )
    grid = integer_grid(spans, by, "lo", "hi", step_ms, "window_end_ms", chunk)
    return grid.join(counts, [*by, "window_end_ms"], "left").select(
        *by, "window_end_ms", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def fill_partition_gaps(counts: DataFrame) -> DataFrame:
    """Every partition's count in each window between its topic's first and last one, 0 where it has none."""
    spans = counts.groupBy("topic").agg(F.min("window_end_ms").alias("lo"), F.max("window_end_ms").alias("hi"))
    spans = counts.select("topic", "partition").distinct().join(spans, "topic")
    by = ["topic", "partition"]
    grid = integer_grid(spans, by, "lo", "hi", WINDOW_MS, "window_end_ms")
    return grid.join(counts, [*by, "window_end_ms"], "left").select(
        *by, "window_end_ms", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def format_counts(counts: DataFrame, carry: Sequence[str] = ("topic", "window_end_ms")) -> DataFrame:
    """Result records with no key and value ``word<TAB>count``."""
    return counts.select(
        *carry,
        F.lit(None).cast("string").alias("key"),
        count_line("word", "count").alias("value"),
    )


def format_keyed_counts(
    counts: DataFrame, carry: Sequence[str] = ("topic", "window_end_ms")
) -> DataFrame:
    """Result records under the message key with value ``word<TAB>count``."""
    return counts.select(*carry, "key", count_line("word", "count").alias("value"))


def count_lines(counts: DataFrame, carry: Sequence[str]) -> DataFrame:
    """``carry..., line`` with ``line = word<TAB>count`` for text output."""
    return counts.select(*carry, count_line("word", "count").alias("line"))


def collect_counts(counts: DataFrame, by: Sequence[str] = ("topic", "window_end_ms")) -> DataFrame:
    """Regroup counts by word into lists of counts (one element each when counting came first)."""
    return counts.groupBy(*by, "word").agg(F.collect_list("count").alias("counts"))


def sum_counts(lists: DataFrame, carry: Sequence[str] = ("topic", "window_end_ms", "word")) -> DataFrame:
    """Add up each list of counts; an empty list gives 0."""
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return lists.select(*carry, total.alias("count"))


def merge_counts(counts: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Each word's per-window counts concatenated in ascending window order.

    The list holds one element per window the word occurs in, so it grows with the number of
    windows (time), not with the data.  Elements are ordered by sorting (window, count) pairs
    inside the list, never by collecting in arrival order.
    """
    pairs = counts.groupBy(*by, "word").agg(
        F.sort_array(F.collect_list(F.struct("window_end_ms", "count"))).alias("pairs")
    )
    return pairs.select(*by, "word", F.transform("pairs", lambda p: p["count"]).alias("counts"))


def concat_counts(left: Column, right: Column) -> Column:
    """Merge two count lists by concatenation: ``[1, 2]`` and ``[2]`` give ``[1, 2, 2]``."""
    return F.concat(left, right)


def word_count_deltas(
    counts: DataFrame, by: Sequence[str] = ("topic",), step_ms: int = WINDOW_MS, with_lost: bool = False
) -> DataFrame:
    """Each window's count next to the same word's count one window earlier (0 if absent).

    Every count goes to its own window and to the next one, where they are added up; so words are
    counted once, and no task sorts a word's whole history.  ``with_lost`` adds words that a group
    used in the window before and no longer uses, in windows where it has any words at all.
    """
    here = F.struct("window_end_ms", "count", F.lit(0).cast("bigint").alias("previous_count"))
    after = F.struct(
        (F.col("window_end_ms") + step_ms).alias("window_end_ms"),
        F.lit(0).cast("bigint").alias("count"),
        F.col("count").alias("previous_count"),
    )
    sent = counts.select(*by, "word", F.explode(F.array(here, after)).alias("to")).select(*by, "word", "to.*")
    met = sent.groupBy(*by, "window_end_ms", "word").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    if with_lost:
        active = F.max("count").over(Window.partitionBy(*by, "window_end_ms")) > 0
        met = met.withColumn("active", active).where("active")
    else:
        met = met.where("count > 0")
    return met.select(
        *by, "window_end_ms", "word", "count", "previous_count", (F.col("count") - F.col("previous_count")).alias("delta")
    )


def trending_words(
    counts: DataFrame,
    by: Sequence[str] = ("topic",),
    size_ms: int = 3 * WINDOW_MS,
    slide_ms: int = WINDOW_MS,
    k: int = 10,
) -> DataFrame:
    """The ``k`` words of each sliding window whose counts grew most since the window before it.

    ``counts`` is ``by..., window_end_ms, word, count`` for windows of ``slide_ms``.  Windows are
    ``size_ms`` long, and the one before ends where this one begins.  Returns ``by..., window_end_ms,
    rank, word, count, previous_count``; equal growth goes by word.  Each count is sent to the windows
    that hold it and to those that come after, so one aggregate does both sums.
    """
    steps, none = size_ms // slide_ms, F.lit(0).cast("bigint")
    sent = [
        F.struct(
            (F.col("window_end_ms") + i * slide_ms).alias("window_end_ms"),
            (F.col("count") if i < steps else none).alias("count"),
            (F.col("count") if i >= steps else none).alias("previous_count"),
        )
        for i in range(2 * steps)
    ]
    met = counts.select(*by, "word", F.explode(F.array(*sent)).alias("to")).select(*by, "word", "to.*")
    met = met.groupBy(*by, "window_end_ms", "word").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    growth = F.col("count") - F.col("previous_count")
    order = Window.partitionBy(*by, "window_end_ms").orderBy(growth.desc(), F.col("word"))
    ranked = met.where(growth > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*by, "window_end_ms", "rank", "word", "count", "previous_count")


def word_pairs(messages: DataFrame) -> DataFrame:
    """``topic, first_word, second_word, count, lift`` of neighbouring words in the same message.

    ``lift`` is how much more often the pair occurs than if its words were drawn independently.
    """
    neighbours = F.transform(
        F.array(tokens(F.col("value"))),
        lambda words: F.arrays_zip(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("first_word"),
            F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("second_word"),
        ),
    )
    found = messages.where("value IS NOT NULL").select("topic", F.inline(F.flatten(neighbours)))
    pairs = found.groupBy("topic", "first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    first = pairs.groupBy("topic", "first_word").agg(F.sum("count").alias("as_first"))
    second = pairs.groupBy("topic", "second_word").agg(F.sum("count").alias("as_second"))
    total = first.groupBy("topic").agg(F.sum("as_first").alias("all_pairs"))
    joined = pairs.join(first, ["topic", "first_word"]).join(second, ["topic", "second_word"]).join(total, "topic")
    lift = F.col("count").cast("double") * F.col("all_pairs") / (F.col("as_first").cast("double") * F.col("as_second"))
    return joined.select("topic", "first_word", "second_word", "count", lift.alias("lift"))


def top_words(counts: DataFrame, by: Sequence[str] = ("topic", "window_end_ms"), k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per group: count descending, then word ascending.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so each
    map task sends at most ``k`` rows per group.
    """
    order = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.select(*by, "word", "count", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "word", "count")
