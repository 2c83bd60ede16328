"""Readers: stored tables, Kafka topics, raw-record folders and JSON-lines landing folders."""
from wordtally.sources.kafka import (
    assign_offsets_json,
    kafka_source_options,
    read_topic_batch,
    read_topic_stream,
)
from wordtally.sources.tables import read_table

__all__ = [
    "assign_offsets_json",
    "kafka_source_options",
    "read_table",
    "read_topic_batch",
    "read_topic_stream",
]
