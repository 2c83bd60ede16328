"""Streaming jobs of the word-count service.

Each job takes a streaming DataFrame of raw records (``key, value`` as bytes plus
``topic, partition, offset, timestamp, timestamp_type``), from Kafka via
:func:`wordtally.operators.messages.from_kafka` or from a folder of stored records, and a
checkpoint folder.  Restarting a job on the same checkpoint resumes after the last committed
batch; a new checkpoint replays the source from the start.  Jobs that keep nothing of their own
can run without one, and then always start anew.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from wordtally.functions.records import count_line, decode_utf8
from wordtally.functions.text import tokens
from wordtally.functions.windows import WINDOW_MS, window_end_ms
from wordtally.operators import landing
from wordtally.operators.counts import count_words, trending_words, window_word_counts
from wordtally.sinks import ensure_dirs
from wordtally.sources.capped import batch_numbers, records_in
from wordtally.streaming.archive import MessageArchive
from wordtally.streaming.tables import BatchedTable, SeenOffsets, partition_counts_table, slide_counts_table, trends_table

# Micro-batch interval of the service.
BATCH_INTERVAL = "10 seconds"

BatchSink = Callable[[DataFrame, int], None]


@dataclass
class Trigger:
    """How often batches run: every ``interval``, or everything available now and then stop."""

    interval: str | None = BATCH_INTERVAL
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def drain(query: StreamingQuery) -> None:
    """Let a query take everything that is available, in as many batches as it needs, and stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def await_all(queries: Iterable[StreamingQuery], at_once: int = 8) -> None:
    """Wait for queries that end by themselves, with at most ``at_once`` running; if one fails, the others stop.

    Give a generator that starts each query when it is asked for the next.
    """
    running: deque[StreamingQuery] = deque()
    try:
        for query in queries:
            running.append(query)
            if len(running) >= at_once:
                running.popleft().awaitTermination()
        while running:
            running.popleft().awaitTermination()
    finally:
        for query in running:
            query.stop()


def _messages(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    out = [F.col("topic"), F.col("partition"), F.col("offset")]
    for c in columns:
        if c in ("key", "value"):
            out.append(decode_utf8(c).alias(c))
        elif c == "ts":
            out.append(F.col("timestamp").alias("ts"))
    return records.select(*out)


def _first_reads(handle: BatchSink, seen: SeenOffsets | None) -> BatchSink:
    """``handle`` for the records of each batch that earlier ones did not have."""
    if seen is None:
        return handle

    def once(batch: DataFrame, batch_id: int) -> None:
        handle(seen.first_read(batch, batch_id), batch_id)
        seen.add(batch, batch_id)

    return once


def _start(stream: DataFrame, handle: BatchSink, checkpoint: str | None, trigger: Trigger, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", f"{checkpoint}/stream")
    return trigger.apply(writer).foreachBatch(handle).start()


def batch_word_counts(records: DataFrame, keyed: bool = False) -> DataFrame:
    """One micro-batch's word counts as result records: ``key`` (NULL unless keyed) and ``word<TAB>count``."""
    cols = ("key", "value") if keyed else ("value",)
    words = _messages(records, cols).select(
        *(["key"] if keyed else []), F.explode(tokens(F.col("value"))).alias("word")
    )
    counted = words.groupBy(*(["key"] if keyed else []), "word").agg(F.count(F.lit(1)).alias("count"))
    key = F.col("key") if keyed else F.lit(None).cast("string")
    return counted.select(key.alias("key"), count_line("word", "count").alias("value"))


def word_counts_job(
    records: DataFrame,
    sink: BatchSink,
    checkpoint: str | None = None,
    *,
    keyed: bool = False,
    seen: SeenOffsets | None = None,
    trigger: Trigger = Trigger(),
    name: str = "word_counts",
) -> StreamingQuery:
    """Count words in each micro-batch (per message key when ``keyed``) and publish ``word<TAB>count``.

    Counts restart every batch; they are never running totals.  If the source can hold a record
    again, ``seen`` keeps track of positions so that each counts once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink(batch_word_counts(batch, keyed), batch_id)

    return _start(records, _first_reads(handle, seen), checkpoint, trigger, name)


def capped_word_counts_job(
    ranges: DataFrame,
    records: DataFrame,
    sink: BatchSink | None,
    checkpoint: str | None = None,
    *,
    together: Callable[[DataFrame, range], None] | None = None,
    trigger: Trigger = Trigger(),
    name: str = "capped_word_counts",
) -> StreamingQuery:
    """Count words in each micro-batch of a stored topic that is read under a rate cap.

    ``ranges`` comes from :func:`wordtally.sources.capped.read_capped_ranges` over the same
    ``records``; stop the query with :func:`drain` once it has caught up.  If its triggers take several
    batches, give ``together`` in place of ``sink``: it gets their counts with a ``batch_id``, and
    the numbers of all of them, with words or without.
    """

    def handle(batch: DataFrame, trigger_id: int) -> None:
        taken = batch.collect()  # a row for each partition
        found = records_in(records, taken, "value").withColumn("value", decode_utf8("value"))
        counted = count_words(found, ["batch_id"])
        lines = counted.select("batch_id", F.lit(None).cast("string").alias("key"), count_line("word", "count").alias("value"))
        if together:
            together(lines, batch_numbers(taken))
        else:
            sink(lines.drop("batch_id"), trigger_id)

    return _start(ranges, handle, checkpoint, trigger, name)


def latest_values_job(
    records: DataFrame,
    table: BatchedTable,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
    name: str = "latest_values",
) -> StreamingQuery:
    """Keep the latest message of every key in ``table``, judged by offset alone.

    Records without a key are left out.  Copies and records that arrive late do no harm.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.update(_messages(batch, ("key", "value", "ts")).where(F.col("key").isNotNull()), batch_id)

    return _start(records, handle, checkpoint, trigger, name)


def word_totals_job(
    results: DataFrame,
    table: BatchedTable,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
    name: str = "word_totals",
) -> StreamingQuery:
    """Keep published word counts in ``table``, each batch's once, for running totals.

    ``results`` has ``topic, batch_id, value`` with ``word<TAB>count`` values.
    """
    word = F.expr("substring_index(value, '\t', 1)").alias("word")
    count = F.expr("CAST(substring_index(value, '\t', -1) AS BIGINT)").alias("count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.select("topic", word, "batch_id", count), batch_id)

    return _start(results, handle, checkpoint, trigger, name)


def live_partition_counts_job(
    records: DataFrame,
    ticks: DataFrame | None,
    reports: BatchSink,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
    name: str = "live_partition_counts",
) -> StreamingQuery:
    """Report each partition's messages per 10-second window of record time, zeros included.

    ``ticks`` is a stream with a ``timestamp`` that goes on when no message comes, such as Spark's
    ``rate`` source.  A batch reports the windows that ended since the last tick, for every partition
    seen so far, and the new count of each window that its messages fall into, however late.  All
    counts stay in the table ``<checkpoint>/counts`` (see :func:`partition_counts_table`).
    """
    counts = partition_counts_table(f"{checkpoint}/counts")
    seen = SeenOffsets(f"{checkpoint}/seen")
    clock = BatchedTable(f"{checkpoint}/clock", "tick BIGINT", lambda rows: rows.agg(F.max("tick").alias("tick")))
    columns = ["topic", "partition", "offset", "timestamp"]
    stream = records.select(*columns)
    if ticks is not None:
        nothing = [F.lit(None).cast(stream.schema[c].dataType).alias(c) for c in columns[:3]]
        stream = stream.union(ticks.select(*nothing, "timestamp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            messages = batch.where("topic IS NOT NULL")
            fresh = seen.first_read(messages, batch_id).select("topic", "partition", window_end_ms("timestamp").alias("window_end_ms"))
            counts.update(fresh.withColumn("count", F.lit(1).cast("bigint")), batch_id)
            clock.update(batch.where("topic IS NULL").select(F.unix_millis("timestamp").alias("tick")), batch_id)
            known = counts.rows(spark, before=batch_id + 1)
            due = fresh.distinct()
            before, now = (clock.rows(spark, before=b).agg(F.max("tick")).first()[0] for b in (batch_id, batch_id + 1))
            if now is not None:
                # Without an earlier tick only the last window has just ended.
                first = (now if before is None else before + WINDOW_MS) // WINDOW_MS * WINDOW_MS
                ended = F.explode(F.sequence(F.lit(first), F.lit(now), F.lit(WINDOW_MS)))
                if first <= now:
                    due = due.union(known.select("topic", "partition").distinct().select("*", ended)).distinct()
            found = due.join(known, ["topic", "partition", "window_end_ms"], "left")
            reports(found.select("topic", "partition", "window_end_ms", F.coalesce("count", F.lit(0)).alias("count")), batch_id)
            seen.add(messages, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, trigger, name)


def trending_words_job(
    records: DataFrame,
    reports: BatchSink,
    checkpoint: str,
    *,
    size_ms: int = 3 * WINDOW_MS,
    trigger: Trigger = Trigger(),
    name: str = "trending_words",
) -> StreamingQuery:
    """Keep, for sliding windows of record time, the ten words whose use grew most since the window before.

    Lists are in the table ``<checkpoint>/trends`` (see :func:`trends_table`).  ``reports`` gets the
    lists of each window once a record shows that its time has passed, and again whenever a late
    message changes its counts.  Only windows that a batch's messages touch are ranked anew.
    """
    seen = SeenOffsets(f"{checkpoint}/seen")
    counts = slide_counts_table(f"{checkpoint}/slide_counts")
    trends = trends_table(f"{checkpoint}/trends")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts.update(window_word_counts(_messages(seen.first_read(batch, batch_id), ("value", "ts"))), batch_id)
        before, now = (counts.rows(spark, before=b) for b in (batch_id, batch_id + 1))
        reach = F.sequence(F.lit(0), F.lit(2 * size_ms - WINDOW_MS), F.lit(WINDOW_MS))

        def ends(slides: DataFrame, sign: int) -> DataFrame:
            moved = F.explode(F.transform(reach, lambda ms: F.col("window_end_ms") + sign * ms)).alias("window_end_ms")
            return slides.select("topic", "window_end_ms").distinct().select("topic", moved).distinct()

        touched = ends(counts.changes(spark, batch_id), 1).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            on = ["topic", "window_end_ms"]
            ranked = trending_words(now.join(ends(touched, -1), on, "left_semi"), size_ms=size_ms).join(touched, on, "left_semi")
            lists = ranked.groupBy(*on).agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count", "previous_count"))).alias("words"))
            lists = touched.join(lists, on, "left").withColumn("words", F.coalesce("words", F.array()))
            trends.update(lists.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        finally:
            touched.unpersist()
        # A window has passed once some message falls into a later one.
        was, latest = (rows.agg(F.max("window_end_ms")).first()[0] for rows in (before, now))
        if latest is not None:
            fresh = (F.col("batch_id") == batch_id) | (F.col("window_end_ms") >= F.lit(was))
            passed = trends.rows(spark, before=batch_id + 1).where((F.col("window_end_ms") < latest) & fresh)
            reports(passed.select("topic", "window_end_ms", "words"), batch_id)
        seen.add(batch, batch_id)

    return _start(records, handle, checkpoint, trigger, name)


def archive_job(
    records: DataFrame,
    archive: MessageArchive,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
    name: str = "archive",
) -> StreamingQuery:
    """Add every record to ``archive`` once, as stored, however often the source holds it."""
    return _start(records, _first_reads(archive.add, SeenOffsets(f"{checkpoint}/seen")), checkpoint, trigger, name)


def message_counts_job(
    records: DataFrame,
    sink: BatchSink,
    checkpoint: str | None = None,
    *,
    seen: SeenOffsets | None = None,
    trigger: Trigger = Trigger(),
    name: str = "message_counts",
) -> StreamingQuery:
    """Count the messages of each micro-batch, whatever they contain; ``seen`` as for word counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink(batch.agg(F.count(F.lit(1)).alias("count")), batch_id)

    return _start(records, _first_reads(handle, seen), checkpoint, trigger, name)


def file_word_counts(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classified lines tagged with ``batch_id`` -> (``batch_id, line`` word counts, quarantined lines)."""
    classified = classified.where(F.col("line_no").isNotNull())
    valid = classified.where(F.col("status") == "valid")
    words = valid.select("batch_id", F.explode(tokens(F.col("value"))).alias("word"))
    counted = words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))
    bad = classified.where(F.col("status") == "invalid").select("batch_id", "file_path", "line_no", "line")
    return counted.select("batch_id", count_line("word", "count").alias("line")), bad


def _file_ranks(files: DataFrame, counter: str, micro_batch: int) -> DataFrame:
    """``file_path, batch_id``: each file's 0-based rank by (mtime, path) over the whole stream.

    Files earlier micro-batches took are counted in ``<counter>/batch_id=<n>`` (one row per
    micro-batch), so ranks continue across micro-batches and a re-run micro-batch gets the same.
    """
    spark = files.sparkSession
    before = 0
    if micro_batch > 0:
        before = spark.read.parquet(f"{counter}/batch_id={micro_batch - 1}").first()["files"]
    # At most maxFilesPerTrigger rows: the files of one micro-batch.
    order = Window.orderBy("file_mtime", "file_path")
    ranked = files.select(
        "file_path", (F.row_number().over(order) - 1 + F.lit(before)).cast("bigint").alias("batch_id")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    spark.createDataFrame([(before + ranked.count(),)], "files BIGINT").write.mode("overwrite").parquet(
        f"{counter}/batch_id={micro_batch}"
    )
    return ranked


def file_word_counts_job(
    lines: DataFrame,
    output_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
    name: str = "file_word_counts",
) -> StreamingQuery:
    """Validate landed lines, count words per file and write ``word<TAB>count`` lines per file.

    ``lines`` is a stream from :func:`wordtally.sources.files.read_landing_folder_stream`.  Every
    file is one batch: its batch id is its rank by (mtime, path), and its lines go to
    ``<output_folder>/batch_id=<id>``, replaced if the micro-batch re-runs and created even when
    the file yields no words.  With one file per trigger (the service's setting) a batch is a
    micro-batch; taking several files per trigger gives the same directories with fewer
    micro-batches.  Invalid lines go to ``<quarantine_folder>/batch_id=<id>`` with their file
    path and line number.  A zero-byte file has no lines and takes no batch id.
    """


    counter = f"{checkpoint}/file_counts"

    def handle(batch: DataFrame, micro_batch: int) -> None:
        # Each line is parsed once; a quarantined one keeps its text.
        text = F.when(F.col("status") == "invalid", F.col("line")).alias("line")
        classified = landing.classify_lines(batch).select("file_path", "file_mtime", "line_no", text, "status", "value")
        staged = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ranks = _file_ranks(staged.select("file_path", "file_mtime").distinct(), counter, micro_batch)
            # One row per file of this micro-batch: bounded by the files taken per trigger.
            tagged = staged.join(F.broadcast(ranks), "file_path")
            counted, bad = file_word_counts(tagged)
            # A fixed number of tasks, as many small directories take longer than their few bytes suggest.
            tasks = 4 * batch.sparkSession.sparkContext.defaultParallelism
            for frame, folder in ((counted, output_folder), (bad, quarantine_folder)):
                frame.repartition(tasks, "batch_id").write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy("batch_id").format("text" if folder == output_folder else "parquet").save(folder)
            ids = [r["batch_id"] for r in ranks.collect()]
            ensure_dirs(batch.sparkSession, [f"{output_folder}/batch_id={b}" for b in ids])
            ranks.unpersist()
        finally:
            staged.unpersist()

    return _start(lines, handle, checkpoint, trigger, name)


def event_time_word_counts_job(
    records: DataFrame,
    output_folder: str,
    checkpoint: str,
    *,
    window: str = BATCH_INTERVAL,
    delay: str = "0 seconds",
    drop_copies: bool = False,
    trigger: Trigger = Trigger(),
    name: str = "event_time_word_counts",
) -> StreamingQuery:
    """Count words per window of record time; emit each window once the watermark passes it.

    Rows that arrive after the watermark has passed their window are dropped.  Output is Parquet
    with ``topic, window_end_ms, word, count``, appended once per closed window.  The state holds
    one row per open window and word; the RocksDB state store keeps it off the heap at scale.
    With ``drop_copies`` a record that comes again counts once; its position is kept only while its
    window is open, as later copies are dropped like any late row.
    """
    msgs = _messages(records, ("value", "ts")).withWatermark("ts", delay)
    msgs = msgs.select("topic", "partition", "offset", F.window("ts", window).alias("w"), "value")
    if drop_copies:
        msgs = msgs.dropDuplicates(["topic", "partition", "offset", "w"])
    counted = (
        msgs.select("topic", "w", F.explode(tokens(F.col("value"))).alias("word"))
        .groupBy("topic", "w", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("topic", F.unix_millis(F.col("w.end")).alias("window_end_ms"), "word", "count")
    )
    writer = (
        counted.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", output_folder)
        .option("checkpointLocation", f"{checkpoint}/stream")
    )
    return trigger.apply(writer).start()


def event_time_sliding_word_counts_job(
    records: DataFrame,
    output_folder: str,
    checkpoint: str,
    *,
    window: str = "30 seconds",
    slide: str = BATCH_INTERVAL,
    delay: str = "0 seconds",
    drop_copies: bool = False,
    trigger: Trigger = Trigger(),
    name: str = "event_time_sliding_word_counts",
) -> StreamingQuery:
    """Count words over overlapping windows of record time; emit each once the watermark passes it.

    Words are counted once per ``slide``; a second aggregate adds those counts up for each window, so
    a word's occurrences are not copied into every window that holds them.  Late rows are dropped.  ``drop_copies`` is that
    of :func:`event_time_word_counts_job`.
    """
    msgs = records.withWatermark("timestamp", delay).select(
        "topic", "partition", "offset", F.window("timestamp", slide).alias("step"), "value"
    )
    if drop_copies:
        msgs = msgs.dropDuplicates(["topic", "partition", "offset", "step"])
    words = msgs.select("topic", "step", F.explode(tokens(decode_utf8("value"))).alias("word"))
    steps = words.groupBy("topic", "step", "word").agg(F.count(F.lit(1)).alias("count"))
    windows = (
        steps.groupBy("topic", F.window(F.window_time("step"), window, slide).alias("w"), "word")
        .agg(F.sum("count").alias("count"))
        .select("topic", F.unix_millis(F.col("w.end")).alias("window_end_ms"), "word", "count")
    )
    writer = windows.writeStream.queryName(name).outputMode("append").format("parquet")
    writer = writer.option("path", output_folder).option("checkpointLocation", f"{checkpoint}/stream")
    return trigger.apply(writer).start()


def sliding_batch_word_counts_job(
    records: DataFrame,
    output_folder: str,
    checkpoint: str,
    *,
    window_batches: int = 3,
    slide_batches: int = 1,
    trigger: Trigger = Trigger(),
    name: str = "sliding_batch_word_counts",
) -> StreamingQuery:
    """Count words over windows of ``window_batches`` micro-batches that advance every ``slide_batches``.

    Each batch's own counts are kept under ``<checkpoint>/batch_counts/batch_id=<id>``; a window
    ending at batch ``b`` adds up the kept counts of batches ``b - window_batches + 1 .. b``.  Each
    window is counted afresh from its batches, so nothing is ever subtracted, and only the last
    ``window_batches`` batches' counts are read.  Output rows are ``end_batch_id, word, count``
    under ``<output_folder>/end_batch_id=<b>``.
    """
    kept = f"{checkpoint}/batch_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        words = _messages(batch, ("value",)).select(F.explode(tokens(F.col("value"))).alias("word"))
        words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(
            f"{kept}/batch_id={batch_id}"
        )
        if (batch_id + 1) % slide_batches:
            return
        first = max(0, batch_id - window_batches + 1)
        paths = [f"{kept}/batch_id={b}" for b in range(first, batch_id + 1)]
        window = spark.read.schema("word STRING, count BIGINT").parquet(*paths)
        (
            window.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .write.mode("overwrite")
            .parquet(f"{output_folder}/end_batch_id={batch_id}")
        )

    return _start(records, handle, checkpoint, trigger, name)
