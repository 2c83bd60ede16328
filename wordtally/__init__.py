"""Windowed word counting over keyed text messages, built on Spark DataFrames.

The library reads keyed text messages (a Kafka topic, a table of raw topic records, or a
landing folder of JSON-lines files), splits them into words, and counts words, words per
message key and messages per time window or per micro-batch.  Results are written to a
result topic, to one text directory per batch or window, or to the console.

Layout:

* ``functions`` - column expressions: the tokenizer, UTF-8 repair, window arithmetic and
  result-record formatting.
* ``sources`` - readers for tables, Kafka topics, raw-record folders and landing folders.
* ``operators`` - DataFrame -> DataFrame transforms: counts, profiles, sketches, offset-log
  analysis and replays.
* ``plans`` - ready-made queries that take ``(spark, tables_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming jobs, sinks and checkpoint handling.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
