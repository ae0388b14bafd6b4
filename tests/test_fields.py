"""Fields of messages against Python's own JSON reader."""

import datetime as dt
import json
from collections import defaultdict

from fleetwatch.operators.fields import payload_fields

KINDS = {int: "number", float: "number", str: "text", bool: "boolean", dict: "object", list: "array", type(None): "null"}
# Made up for the test: names and values that are easily taken for one another.
VALUES = [
    '{"device_id": 1, "a": "5", "b": 5, "c": NaN, "d": null, "e": {"inner": 1}, "f": [1, {"deep": 2}], "g": true}',
    '{"device_id": 2, "a": 5, "A": "true", " a": "null", "": "", "b": "{\\"x\\": 1}"}',
    r'{"device_id": 2, "a": "say \"a\": 5\\", "café": "é", "s": "s", "q\"": -1e5}',
    '{"device_id": "7", "long": "' + r"\n, \"x\": " * 20_000 + '"}',
    '{"a": 1, "a": 2, "a": "three"}',
    "{}", "[1]", '{"a": 1', "", None, '{"a": 1},"b":1',
]


def test_fields_and_kinds(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [("iot-data", i % 2, i, None if v is None else v.encode(), start + dt.timedelta(hours=i)) for i, v in enumerate([*VALUES, VALUES[1]])]
    messages = spark.createDataFrame(rows + rows[:3], "topic string, kafka_partition int, log_offset long, value binary, broker_time timestamp")
    want = defaultdict(list)
    for _, _, _, value, at in rows:
        try:
            pairs = json.loads(value or "", object_pairs_hook=lambda found: {"pairs": found})
        except ValueError:
            continue
        if isinstance(pairs, dict):
            device = dict(pairs["pairs"]).get("device_id")
            for pair in {(name, KINDS[type(x)]) for name, x in pairs["pairs"]}:
                want[pair].append((at, device if isinstance(device, int) else None))
    found = {(r.field, r.kind): tuple(r[2:]) for r in payload_fields(messages).collect()}
    assert found == {
        pair: (len(seen), len({d for _, d in seen} - {None}), min(seen, key=lambda s: s[0])[0], max(seen, key=lambda s: s[0])[0]) for pair, seen in want.items()
    }
