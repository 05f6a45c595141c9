"""Avro records as Spark column expressions: schemas, binary decoding and encoding.

Spark's own Avro functions live in a separate package that is not always on
the classpath, so flat records are handled here with built-in expressions.
Decoding walks the payload field by field: each step adds the field's value
and the byte position of the next field as columns, which keeps every step a
plain projection inside whole-stage code generation.  Nothing runs in Python.

Supported field types: ``string``, ``bytes``, ``int``, ``long``, ``boolean``
and unions of ``null`` with one of those.  Variable-length integers follow the
Avro specification: little-endian groups of 7 bits, high bit set on every byte
but the last, zigzag sign folding.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMITIVES = ("string", "bytes", "int", "long", "boolean")
SPARK_TYPES = {"string": "string", "bytes": "binary", "int": "int", "long": "bigint", "boolean": "boolean"}
MAX_VARINT_BYTES = {"int": 5, "long": 10}
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1

# Single-object encoding: the two marker bytes that start a framed record.
FRAME_MARKER_HEX = "C301"
FRAME_HEADER_BYTES = 10


@dataclass(frozen=True)
class AvroField:
    """One field of a flat record: its value type and, for a union, the branch order."""

    name: str
    type: str
    branches: tuple[str, ...] | None = None
    has_default: bool = False
    default: Any = None

    @property
    def nullable(self) -> bool:
        return self.branches is not None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.type]


@dataclass(frozen=True)
class RecordSchema:
    """A flat Avro record schema."""

    name: str
    fields: tuple[AvroField, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @classmethod
    def from_json(cls, text: str) -> "RecordSchema":
        doc = json.loads(text)
        if doc.get("type") != "record":
            raise ValueError("only record schemas are supported")
        name = doc["name"] if not doc.get("namespace") else f"{doc['namespace']}.{doc['name']}"
        fields = []
        for f in doc["fields"]:
            t = f["type"]
            if isinstance(t, list):
                kinds = [b if isinstance(b, str) else b.get("type") for b in t]
                values = [k for k in kinds if k != "null"]
                if len(t) != 2 or "null" not in kinds or values[0] not in PRIMITIVES:
                    raise ValueError(f"unsupported union in field {f['name']}: {t}")
                fields.append(AvroField(f["name"], values[0], tuple(kinds), "default" in f, f.get("default")))
            else:
                kind = t if isinstance(t, str) else t.get("type")
                if kind not in PRIMITIVES:
                    raise ValueError(f"unsupported type in field {f['name']}: {t}")
                fields.append(AvroField(f["name"], kind, None, "default" in f, f.get("default")))
        return cls(name, tuple(fields))


# ---------------------------------------------------------------------------
# Decoding
#
# Expressions are written as SQL text and handed to Spark one stage at a time:
# building them as Python Column objects would cost one round trip to the JVM
# per operator, thousands per record schema.


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _stage(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def _read_varint(df: DataFrame, data: str, pos: str, tag: str, max_bytes: int) -> DataFrame:
    """Add ``{tag}_v`` (zigzag-decoded value), ``{tag}_n`` (bytes used), ``{tag}_ok``.

    Reads a window of 10 bytes at ``pos`` as hex.  The varint ends at the
    first byte below 0x80; it is valid when that byte lies inside the payload
    and within ``max_bytes``.
    """
    w, n, hi, lo = q(f"{tag}_w"), q(f"{tag}_n"), q(f"{tag}_hi"), q(f"{tag}_lo")
    df = _stage(df, {f"{tag}_w": f"hex(substring({q(data)}, {q(pos)}, 10))"})
    df = _stage(
        df,
        {
            f"{tag}_n": f"CAST(length(regexp_extract({w}, '^((?:[89A-F][0-9A-F])*)', 1)) DIV 2 + 1 AS INT)",
            f"{tag}_hi": f"CAST(conv(substring(rpad({w}, 20, '0'), 1, 16), 16, -10) AS BIGINT)",
            f"{tag}_lo": f"CAST(conv(substring(rpad({w}, 20, '0'), 17, 4), 16, 10) AS BIGINT)",
        },
    )
    groups = []
    for i in range(max_bytes):
        if i < 8:
            byte = f"(shiftright({hi}, {56 - 8 * i}) & 255L)"
        else:
            byte = f"(shiftright({lo}, 8) & 255L)" if i == 8 else f"({lo} & 255L)"
        groups.append(f"(CASE WHEN {n} > {i} THEN shiftleft({byte} & 127L, {7 * i}) ELSE 0L END)")
    raw = " | ".join(groups)
    df = _stage(df, {f"{tag}_raw": raw, f"{tag}_ok": f"({n} <= {max_bytes} AND {n} * 2 <= length({w}))"})
    r = q(f"{tag}_raw")
    return _stage(df, {f"{tag}_v": f"(shiftrightunsigned({r}, 1) ^ (-({r} & 1L)))"})


def _read_value(df: DataFrame, data: str, pos: str, ok: str, fld: AvroField, out: str, tag: str) -> DataFrame:
    """Read one non-union value at ``pos``; sets ``out``, advances ``pos``, narrows ``ok``."""
    d, p, k = q(data), q(pos), q(ok)
    v, n, vok = q(f"{tag}_v"), q(f"{tag}_n"), q(f"{tag}_ok")
    if fld.type in ("string", "bytes"):
        df = _read_varint(df, data, pos, tag, 10)
        good = f"({k} AND {vok} AND {v} >= 0 AND {v} <= length({d}) - {p} - {n} + 1)"
        df = _stage(df, {f"{tag}_good": good})
        g = q(f"{tag}_good")
        length = f"CAST(CASE WHEN {g} THEN {v} ELSE 0 END AS INT)"
        value = f"substring({d}, {p} + {n}, {length})"
        if fld.type == "string":
            value = f"CAST({value} AS STRING)"
        df = _stage(
            df,
            {
                out: f"CASE WHEN {g} THEN {value} END",
                pos: f"CASE WHEN {g} THEN {p} + {n} + {length} ELSE {p} END",
                ok: g,
            },
        )
        return df
    if fld.type in ("int", "long"):
        df = _read_varint(df, data, pos, tag, MAX_VARINT_BYTES[fld.type])
        fits = f"{vok} AND {v} BETWEEN {INT_MIN} AND {INT_MAX}" if fld.type == "int" else vok
        df = _stage(df, {f"{tag}_good": f"({k} AND {fits})"})
        g = q(f"{tag}_good")
        df = _stage(
            df,
            {
                out: f"CAST(CASE WHEN {g} THEN {v} END AS {fld.spark_type})",
                pos: f"CASE WHEN {g} THEN {p} + {n} ELSE {p} END",
                ok: g,
            },
        )
        return df
    if fld.type == "boolean":
        byte = f"CAST(conv(hex(substring({d}, {p}, 1)), 16, 10) AS INT)"
        df = _stage(df, {f"{tag}_good": f"({k} AND {p} <= length({d}) AND {byte} IN (0, 1))"})
        g = q(f"{tag}_good")
        df = _stage(
            df,
            {out: f"CASE WHEN {g} THEN {byte} = 1 END", pos: f"CASE WHEN {g} THEN {p} + 1 ELSE {p} END", ok: g},
        )
        return df
    raise ValueError(f"unsupported type {fld.type}")


def seal(df: DataFrame, produced: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep`` (all other columns by default) and pass ``produced`` through a one-row generator.

    Each decode step refers to the previous step's position several times.
    Without a boundary, a filter on a decoded column would be pushed down and
    every step inlined into it, growing the expression exponentially.  Filters
    are not pushed below a generator for the columns it outputs, so the decode
    is planned, and run, once.  Working columns left out of both lists are
    dropped here.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in produced]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in produced]))))


def decode_binary(df: DataFrame, data: str, schema: RecordSchema, prefix: str = "") -> DataFrame:
    """Decode one Avro binary record at the start of column ``data``.

    Adds ``{prefix}ok`` and one column per field (``{prefix}{name}``, typed);
    bytes after the record are ignored and reported in ``{prefix}end`` (the
    1-based position after the record).  A payload that ends early, a union
    branch out of range, a negative length or an int outside 32 bits gives
    ok = false and null fields; so does a null payload.
    """
    pos, ok = f"{prefix}end", f"{prefix}ok"
    kept = list(df.columns)
    df = _stage(df, {pos: "1", ok: f"{q(data)} IS NOT NULL"})
    for i, fld in enumerate(schema.fields):
        out, tag = f"{prefix}{fld.name}", f"{prefix}_f{i}"
        if i:
            # A stage of its own for each field keeps the generated methods small enough to be compiled.
            df = seal(df, [pos, ok, f"{prefix}{schema.fields[i - 1].name}"], keep=kept)
            kept.append(f"{prefix}{schema.fields[i - 1].name}")
        if not fld.nullable:
            df = _read_value(df, data, pos, ok, fld, out, tag)
            continue
        bt = f"{tag}b"
        df = _read_varint(df, data, pos, bt, MAX_VARINT_BYTES["int"])
        null_at = fld.branches.index("null")
        b, bn, bok = q(f"{bt}_v"), q(f"{bt}_n"), q(f"{bt}_ok")
        df = _stage(df, {f"{tag}_u": f"({q(ok)} AND {bok} AND {b} BETWEEN 0 AND 1)"})
        u = q(f"{tag}_u")
        df = _stage(
            df,
            {
                f"{tag}_isnull": f"({u} AND {b} = {null_at})",
                f"{tag}_go": f"({u} AND {b} <> {null_at})",
                ok: u,
                pos: f"CASE WHEN {u} THEN {q(pos)} + {bn} ELSE {q(pos)} END",
            },
        )
        # Read the value branch only where the union says a value follows.
        df = _read_value(df, data, pos, f"{tag}_go", fld, out, tag)
        df = _stage(df, {ok: f"({q(ok)} AND ({q(tag + '_isnull')} OR {q(tag + '_go')}))"})
    # Null every field of a failed record, so a failure never leaks partial values.
    df = _stage(df, {f"{prefix}{f.name}": f"CASE WHEN {q(ok)} THEN {q(prefix + f.name)} END" for f in schema.fields})
    return seal(df, [ok, *[f"{prefix}{f.name}" for f in schema.fields], pos], keep=kept)


# ---------------------------------------------------------------------------
# Encoding


def varint_sql(value: str) -> str:
    """SQL for the Avro variable-length bytes of a non-negative (unsigned) 64-bit value."""
    parts = []
    for i in range(10):
        rest = f"shiftrightunsigned({value}, {7 * i})"
        more = f"shiftrightunsigned({value}, {7 * (i + 1)}) <> 0"
        byte = f"(({rest} & 127L) | (CASE WHEN {more} THEN 128L ELSE 0L END))"
        emit = "true" if i == 0 else f"{rest} <> 0"
        parts.append(f"CASE WHEN {emit} THEN lpad(hex({byte}), 2, '0') END")
    return f"unhex(concat_ws('', {', '.join(parts)}))"


def zigzag_sql(value: str) -> str:
    """SQL folding the sign of a 64-bit integer into the lowest bit."""
    v = f"CAST({value} AS BIGINT)"
    return f"(shiftleft({v}, 1) ^ shiftright({v}, 63))"


def _encode_value_sql(fld: AvroField, value: str) -> str:
    if fld.type in ("string", "bytes"):
        raw = f"CAST({value} AS BINARY)"
        return f"concat({varint_sql(zigzag_sql(f'octet_length({raw})'))}, {raw})"
    if fld.type in ("int", "long"):
        return varint_sql(zigzag_sql(value))
    if fld.type == "boolean":
        return f"unhex(CASE WHEN {value} THEN '01' ELSE '00' END)"
    raise ValueError(f"unsupported type {fld.type}")


def encode_binary_sql(schema: RecordSchema, values: dict[str, str]) -> str:
    """SQL for the bare Avro binary encoding of one record; ``values`` maps fields to SQL expressions."""
    parts = []
    for fld in schema.fields:
        v = values[fld.name]
        if fld.nullable:
            null_at = fld.branches.index("null")
            head_null = varint_sql(zigzag_sql(str(null_at)))
            head_value = varint_sql(zigzag_sql(str(1 - null_at)))
            parts.append(f"CASE WHEN {v} IS NULL THEN {head_null} ELSE concat({head_value}, {_encode_value_sql(fld, v)}) END")
        else:
            parts.append(_encode_value_sql(fld, v))
    return f"concat({', '.join(parts)})"


def encode_binary(schema: RecordSchema, values: dict[str, str] | None = None) -> Column:
    """Bare Avro binary encoding of one record, from the columns named by its fields by default."""
    names = values or {f.name: q(f.name) for f in schema.fields}
    return F.expr(encode_binary_sql(schema, names))


def frame(fingerprint_hex: str, body: Column) -> Column:
    """Single-object framing: marker bytes C3 01, the 8 fingerprint bytes, then the record."""
    return F.concat(F.unhex(F.lit(FRAME_MARKER_HEX + fingerprint_hex.upper())), body)


# ---------------------------------------------------------------------------
# Schema resolution


def resolve_fields(writer: RecordSchema, reader: RecordSchema, values: dict[str, Column]) -> dict[str, Column] | None:
    """Read a writer's decoded values into the reader schema, by field name.

    A reader field the writer lacks takes the reader's default; writer fields
    the reader lacks are dropped.  Returns None when a reader field has no
    value and no default, which means records of this writer are rejected.
    """
    out = {}
    for fld in reader.fields:
        if writer.field(fld.name) is not None:
            out[fld.name] = values[fld.name].cast(fld.spark_type)
        elif fld.has_default:
            out[fld.name] = F.lit(fld.default).cast(fld.spark_type)
        else:
            return None
    return out
