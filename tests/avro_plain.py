"""A plain-Python reader of flat Avro records, used by the tests as an independent check.

It follows the encoding rules directly, one byte at a time, and shares no code
with the Spark expressions under test.
"""

import json

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


class Bad(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int):
    value, shift = 0, 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            raise Bad("ends early")
        b = buf[pos + i]
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            value &= (1 << 64) - 1
            return (value >> 1) ^ -(value & 1), pos + i + 1
    raise Bad("varint too long")


def read_binary(buf: bytes, fields):
    """fields: list of (name, type, nullable). Returns dict or raises Bad."""
    pos, out = 0, {}
    for name, kind, nullable in fields:
        if nullable:
            branch, pos = _varint(buf, pos, 5)
            if branch not in (0, 1):
                raise Bad("branch")
            if branch == 0:
                out[name] = None
                continue
        if kind == "string":
            n, pos = _varint(buf, pos, 10)
            if n < 0 or pos + n > len(buf):
                raise Bad("length")
            out[name] = buf[pos : pos + n]
            pos += n
        elif kind == "int":
            v, pos = _varint(buf, pos, 5)
            if not INT_MIN <= v <= INT_MAX:
                raise Bad("int range")
            out[name] = v
        else:
            raise ValueError(kind)
    return out


def read_json(text, fields):
    """Strict Avro JSON for flat records of string, int and [null, string]."""
    try:
        obj = json.loads(text)
    except Exception as e:
        raise Bad("json") from e
    if not isinstance(obj, dict):
        raise Bad("not an object")
    out = {}
    for name, kind, nullable in fields:
        if name not in obj:
            raise Bad("missing")
        v = obj[name]
        if nullable:
            if v is None:
                out[name] = None
                continue
            if not isinstance(v, dict) or list(v.keys()) != [kind]:
                raise Bad("union")
            v = v[kind]
        if kind == "string":
            if not isinstance(v, str):
                raise Bad("type")
            out[name] = v.encode("utf-8")
        elif kind == "int":
            if isinstance(v, bool) or not isinstance(v, int) or not INT_MIN <= v <= INT_MAX:
                raise Bad("type")
            out[name] = v
    return out


def write_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def write_binary(record: dict, fields) -> bytes:
    out = bytearray()
    for name, kind, nullable in fields:
        v = record[name]
        if nullable:
            if v is None:
                out += write_varint(0)
                continue
            out += write_varint(1)
        if kind == "string":
            raw = v if isinstance(v, bytes) else v.encode("utf-8")
            out += write_varint(len(raw)) + raw
        else:
            out += write_varint(v)
    return bytes(out)


METRIC_FIELDS = [("request_id", "string", False), ("flight_id", "string", False), ("status", "int", False), ("created_at", "string", True)]
