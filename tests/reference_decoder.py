"""A plain-Python statement of the message rules, used to check the Spark expressions."""

import json

MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799
METRICS = ("temperature", "humidity", "pressure")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def decode(value):
    """(device_id, epoch seconds, temperature, humidity, pressure, is_corrupt) of one message."""
    out = {"device_id": None, "ts": None, "temperature": None, "humidity": None, "pressure": None}
    if value is None or len(value) == 0:
        return out, False
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=float)
    except (ValueError, UnicodeDecodeError):
        return out, True
    if not isinstance(obj, dict):
        return out, True
    bad = False
    d = obj.get("device_id")
    if d is not None:
        if _is_int(d) and -(2**31) <= d < 2**31:
            out["device_id"] = d
        else:
            bad = True
    t = obj.get("timestamp")
    if t is not None:
        if _is_int(t) and -(2**63) <= t < 2**63:
            if MIN_EPOCH <= t <= MAX_EPOCH:
                out["ts"] = t
        else:
            bad = True
    for m in METRICS:
        v = obj.get(m)
        if v is None:
            continue
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out[m] = float(v)
        else:
            bad = True
    return out, bad
