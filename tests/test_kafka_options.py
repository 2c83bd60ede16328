"""Kafka reader and writer options; no broker is needed to check what the jobs would send."""

import json

import pytest

from wordtally.sources.kafka import assign_offsets_json, capped_partition_options, kafka_source_options


def test_source_reads_from_earliest_with_a_per_partition_cap():
    opts = kafka_source_options("b:9092", "msg.chat.v1", max_rate_per_partition=50, partitions=8)
    assert opts["subscribe"] == "msg.chat.v1" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == str(50 * 10 * 8)
    with pytest.raises(ValueError):
        kafka_source_options("b:9092", "t", max_rate_per_partition=50)


def test_assign_named_partitions_from_offsets():
    assign, starting = assign_offsets_json("msg.chat.v1", {3: 1000, 1: -2})
    assert json.loads(assign) == {"msg.chat.v1": [1, 3]}
    assert json.loads(starting) == {"msg.chat.v1": {"1": -2, "3": 1000}}
    opts = kafka_source_options("b:9092", assign=assign, starting_offsets=starting)
    assert "subscribe" not in opts and opts["assign"] == assign


def test_each_partition_has_its_own_cap():
    options = capped_partition_options("b:9092", "msg.chat.v1", [0, 5], 50)
    assert [json.loads(o["assign"]) for o in options] == [{"msg.chat.v1": [0]}, {"msg.chat.v1": [5]}]
    assert {o["maxOffsetsPerTrigger"] for o in options} == {"500"}
