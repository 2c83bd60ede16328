"""Landing-line validation agrees with a line-by-line Python validator, on odd and real lines."""

from __future__ import annotations

import datetime as dt
import json
import re

from wordtally.operators import landing

_JAVA_SPACE = " \t\n\x0b\x0c\r"
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?Z\Z")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate member")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def classify(line: str):
    s = line[1:] if line.startswith("﻿") else line
    s = s.strip(_JAVA_SPACE)
    if not s:
        return ("blank",)
    try:
        obj = json.loads(s, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return ("invalid",)
    if not isinstance(obj, dict):
        return ("invalid",)

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    p, o = obj.get("partition"), obj.get("offset")
    if not (is_int(p) and -(2**31) <= p < 2**31 and is_int(o) and -(2**63) <= o < 2**63):
        return ("invalid",)
    for k in ("key", "value"):
        if k in obj and obj[k] is not None and not isinstance(obj[k], str):
            return ("invalid",)
    ts = obj.get("ts")
    if ts is None:
        when = None
    elif is_int(ts):
        when = ts * 1000
    elif isinstance(ts, str) and ts.isascii() and ts.isdigit():
        when = int(ts) * 1000
    elif isinstance(ts, str) and _ISO.match(ts):
        parsed = dt.datetime.fromisoformat(ts[:-1] + "+00:00")
        when = int(parsed.timestamp()) * 1_000_000 + parsed.microsecond
    else:
        return ("invalid",)
    return ("valid", obj.get("key"), obj.get("value"), when, p, o)


# Made-up landed lines for the test, including damaged ones.
ODD_LINES = [
    '{"key": "k", "value": "v", "ts": 1000, "partition": 1, "offset": 5}',
    '﻿{"key": null, "value": "caf\\u00e9", "ts": "1000", "partition": 0, "offset": 6}\r',
    '{"value": "v", "ts": "2026-11-02T00:00:01.250Z", "partition": 0, "offset": 7, "source_host": "h"}',
    '   ',
    '',
    '{"key": "k", "value": "trunc',
    '{"key": 5, "value": "v", "partition": 0, "offset": 8}',
    '{"key": "k", "value": "v", "partition": 1.0, "offset": 8}',
    '{"key": "k", "value": "v", "partition": "1", "offset": 8}',
    '{"key": "k", "value": "v", "partition": 1}',
    '{"key": "k", "value": "v", "ts": "2026-11-02 00:00:01", "partition": 1, "offset": 9}',
    '{"key": "k", "value": "v", "ts": 1.5, "partition": 1, "offset": 9}',
    '{"key": "k", "value": "v", "ts": "1000\\n", "partition": 1, "offset": 9}',
    '{"key": "k", "value": "v", "ts": "2026-11-02T00:00:01Z\\n", "partition": 1, "offset": 9}',
    '{"key": "k", "value": "v", "partition": 1, "offset": 9} trailing',
    '{"key": "k", "value": "v", "partition": 1, "offset": 9}, 0] [{}',
    '[{"partition": 1, "offset": 9}]',
    '{"key": "k", "value": ["v"], "partition": 1, "offset": 9}',
    '{"partition": 1, "offset": 10, "ts": null, "key": "\\"q\\"\\t"}',
    '{"partition": 3000000000, "offset": 10}',
]


def _spark_classes(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no INT, line STRING")
    out = {}
    for r in landing.classify_lines(df).collect():
        if r.status != "valid":
            out[r.line_no] = (r.status,)
        else:
            ts = r.ts
            when = None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + ts.microsecond
            out[r.line_no] = ("valid", r.key, r.value, when, r.partition, r.offset)
    return out


def test_odd_lines(spark):
    got = _spark_classes(spark, ODD_LINES)
    for i, line in enumerate(ODD_LINES):
        assert got[i] == classify(line), line


def test_every_landed_line(spark, data_root):
    for sub in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_root}/{sub}/landed_lines.parquet").select("line_no", "line")
        rows = table.collect()
        lines = [r.line for r in rows]
        got = _spark_classes(spark, lines)
        mismatches = [(l, got[i], classify(l)) for i, l in enumerate(lines) if got[i] != classify(l)]
        assert not mismatches, mismatches[:3]
