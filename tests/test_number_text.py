"""A number member gives its own JSON text, wherever else in the payload numbers stand."""

from __future__ import annotations

import json
import random

from pvstream.operators.decode import bad_records, decode_events, valid_events

TIME = '"event_time":"2026-11-11 10:00:00.000"'


def test_tried_payloads(spark):
    cases = {
        '{"x":{"session_id":1.0},"session_id":1.00,%s}': "1.00",
        '{"session_id":1e400,%s}': "1e400",
        '{"session_id":-0,%s}': "-0",
        '{"x":{"session_id":1.50},"session_id":"1.5",%s}': "1.5",
        '{"name":"a \\\\\\" 7.50, ","session_id": 12E+3 ,%s}': "12E+3",
        '{"session_id":0,%s}': "0",
        '{"session_id":123456789012345678901234567890,%s}': "123456789012345678901234567890",
        '{"session_id":"\\"Infinity\\"",%s}': '"Infinity"',
        '{"session_id":[1.50],"session_id":2.50,%s}': "2.50",
    }
    rows = [(k, text % TIME) for k, text in enumerate(cases)]
    found = {r["id"]: r["session_id"] for r in valid_events(decode_events(spark.createDataFrame(rows, "id int, value string"))).collect()}
    assert found == dict(enumerate(cases.values()))


def test_bad_numbers_stay_bad(spark):
    texts = ['{1:2,%s}', '{"a":01,%s}', '{"a":1.,%s}', '{"a":1 2,%s}', '{"a":--1,%s}', '{"session_id":1.50 "b":1,%s}']
    decoded = decode_events(spark.createDataFrame([(t % TIME,) for t in texts], "value string"))
    assert [r["reason"] for r in bad_records(decoded).collect()] == ["malformed_json"] * len(texts)


def test_a_numeric_time_is_judged_by_its_own_text(spark):
    texts = ['{"event_time":12345678.90}', '{"event_time":1234567.9}', '{"event_time":1e5}']
    found = decode_events(spark.createDataFrame([(t,) for t in texts], "value string")).select("event_time", "reason").collect()
    assert [tuple(r) for r in found] == [
        ("12345678.90", "unparseable_event_time"), ("1234567.9", "short_event_time"), ("1e5", "short_event_time"),
    ]


def test_random_numbers_keep_their_text(spark):
    draw = random.Random(9)
    numbers = [f"{draw.choice(['', '-'])}{draw.choice(['0', str(draw.randrange(1, 10**9))])}{draw.choice(['', '.0', '.50', '.125'])}{draw.choice(['', 'e3', 'E-7', 'e+12'])}" for _ in range(400)]
    rows = [(k, f'{{"other":[{n}, "{n}"],"name":{json.dumps(draw.choice(["a", "q\"1.0,", "\\"]))},"session_id" : {n} }}') for k, n in enumerate(numbers)]
    found = decode_events(spark.createDataFrame(rows, "id int, value string")).select("id", "session_id").collect()
    assert [r[1] for r in sorted(found)] == numbers
