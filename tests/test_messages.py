"""Message decoding against a plain-Python decoder, encoding round trip and landing law."""

from __future__ import annotations

import json
import math
import os

from vitalwatch.schema import READING_FIELDS, VITALS
from vitalwatch.sources import messages


def plain_decode(body):
    """Plain-Python statement of the decoding rules, for comparison."""
    if body is None:
        return None
    text = body[1:] if body.startswith("﻿") else body
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    out = []
    for name in READING_FIELDS:
        v = value.get(name)
        if name in VITALS:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok else None)
        else:
            out.append(v if isinstance(v, str) else None)
    return tuple(out)


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


# Made-up message bodies for the test, covering the malformed shapes a queue can deliver.
BODIES = [
    '{"patient_id": "P1", "heart_rate": 72.5, "timestamp": "2025-06-02T00:00:00Z"}',
    "﻿" + '{"patient_id": "P1", "glucose": 110}',
    "[]", "null", "42", '"ping"', "", "   ", '{"patient_id": "P1"',
    '{"patient_id": "P1", "heart_rate": "72.5"}',
    '{"patient_id": "P1", "heart_rate": "abc", "glucose": NaN}',
    '{"patient_id": 123, "age_group": true, "heart_rate": "NaN"}',
    '{\n "patient_id": "P1",\n "spo2": 97\n}\n',
    '{"patient_id": null, "note": "café", "diag": "x", "fw": {"v": [1, 2]}}',
    '{"patient_id": " p1 ", "battery_pct": 40, "heart_rate": -1e1}',
]


def test_decoder_matches_plain_decoder_on_made_up_bodies(spark):
    frame = spark.createDataFrame([(str(i), None, b) for i, b in enumerate(BODIES)], "message_id string, received_at timestamp, body string")
    decoded, rejected = messages.split_messages(frame)
    got = {r["message_id"]: tuple(r[f] for f in READING_FIELDS) for r in decoded.collect()}
    rejected_ids = {r["message_id"] for r in rejected.collect()}
    for i, body in enumerate(BODIES):
        expected = plain_decode(body)
        if expected is None:
            assert str(i) in rejected_ids, body
        else:
            assert all(_same(a, b) for a, b in zip(got[str(i)], expected)), (body, got[str(i)], expected)


def test_decoder_matches_plain_decoder_on_odd_table(spark, odd_dir):
    msgs = spark.read.parquet(os.path.join(odd_dir, "vital_messages.parquet"))
    decoded, rejected = messages.split_messages(msgs)
    rows = msgs.select("message_id", "receive_count", "body").collect()
    expected_ok = sum(plain_decode(r.body) is not None for r in rows)
    assert decoded.count() == expected_ok
    assert rejected.count() == len(rows) - expected_ok
    sample = {(r.message_id, r.body): plain_decode(r.body) for r in rows[:400]}
    got = decoded.join(msgs.select("message_id", "body").limit(400), "message_id").collect()
    for r in got:
        expected = sample.get((r.message_id, r.body))
        if expected is not None:
            assert all(_same(r[f], e) for f, e in zip(READING_FIELDS, expected))


def test_encode_round_trip(spark, odd_dir):
    readings = spark.read.parquet(os.path.join(odd_dir, "vital_readings.parquet"))
    encoded = messages.encode_messages(readings).withColumnRenamed("value", "body")
    frame = encoded.selectExpr("'x' AS message_id", "CAST(NULL AS TIMESTAMP) AS received_at", "body")
    decoded, rejected = messages.split_messages(frame)
    assert rejected.count() == 0
    back = decoded.select(*READING_FIELDS)
    original = readings.select(*READING_FIELDS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_landed_lines_have_no_breaks(spark, odd_dir):
    from vitalwatch.sources.landing import landed_lines

    msgs = spark.read.parquet(os.path.join(odd_dir, "vital_messages.parquet"))
    lines = [r.value for r in landed_lines(msgs).collect()]
    bodies = [r.body for r in msgs.select("body").collect()]
    assert all("\n" not in v and "\r" not in v for v in lines)
    assert all(v.replace(" ", "") == b.replace("\r", "").replace("\n", "").replace(" ", "") for v, b in zip(lines, bodies))


def test_a_body_is_exactly_one_object(spark):
    # Bodies made up for the test: one object, then objects with something after them.
    good = ['{"patient_id": "a"}', ' {"patient_id": "b", "patient_id": "a"}\n']
    bad = ['{"patient_id": "a"} junk}', '{"patient_id": "a"}{"patient_id": "b"}', '{"patient_id": "a"},7,{"patient_id": "b"}', "[{}]", "7", "", None]
    rows = spark.createDataFrame([(str(i), None, body) for i, body in enumerate(good + bad)], "message_id string, received_at timestamp, body string")
    assert [r.patient_id for r in messages.decode_messages(rows).orderBy("message_id").collect()] == ["a", "a"]
    assert messages.quarantine_bad_messages(rows).count() == len(bad)
