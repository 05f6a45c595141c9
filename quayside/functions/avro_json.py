"""Avro's JSON encoding of flat records, read with Spark's JSON parser and variant type.

The Avro JSON encoding is stricter than Spark's ``from_json`` into columns: every
field must be present (defaults do not apply), an int must be a JSON integer, a
string must be a JSON string, and a non-null union value is wrapped in an
object that names its branch, e.g. ``{"string": "..."}``.  Read as a map of
variants, an object keeps the JSON type of every value and the order of repeated
names, of which the first counts.  Field order is free and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.avro import AvroField, RecordSchema, seal

# The variant type that a JSON value of each Avro type must parse to.
VARIANT_TYPES = {"string": "STRING", "int": "BIGINT", "long": "BIGINT", "boolean": "BOOLEAN"}
# Only what the JSON standard allows.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A brace outside strings, or everything up to the next one.
BRACES_AND_REST = r'(?s)[{}]|(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")++'
WHITE_SPACE_ONLY = r"\A[ \t\n\r]*\z"


def _typed(node: Column, path: str, fld: AvroField) -> tuple[Column, Column]:
    """(check, value) of the value at ``path`` as the field's plain type."""
    if fld.type not in VARIANT_TYPES:
        raise ValueError(f"JSON decoding does not support {fld.type}")
    value = F.try_variant_get(node, path, fld.spark_type)
    check = (F.schema_of_variant(F.try_variant_get(node, path, "variant")) == F.lit(VARIANT_TYPES[fld.type])) & value.isNotNull()
    return check, value


def object_length(data: Column) -> Column:
    """Bytes up to the closing brace of the JSON object that ``data`` (binary) begins with.

    Braces inside strings don't count.  0 if no object ends.  Bytes are read as
    Latin-1, one character each, so what follows the object may be anything.
    """
    pieces = F.regexp_extract_all(F.decode(data, "ISO-8859-1"), F.lit(BRACES_AND_REST), F.lit(0))

    def step(at: Column, piece: Column) -> Column:
        depth = at["depth"] + F.when(piece == "{", 1).when(piece == "}", -1).otherwise(0)
        ended = at["ended"] | ((piece == "}") & (depth <= 0))
        after = F.struct((at["length"] + F.length(piece)).alias("length"), depth.alias("depth"), ended.alias("ended"))
        return F.when(at["ended"], at).otherwise(after)

    start = F.struct(F.lit(0).alias("length"), F.lit(0).alias("depth"), F.lit(False).alias("ended"))
    return F.aggregate(pieces, start, step, lambda at: F.when(at["ended"], at["length"]).otherwise(0))


def split_object(df: DataFrame, data: str, record: str, rest: str) -> DataFrame:
    """Cut ``data`` (binary or text) behind its first JSON object into ``record`` (text) and ``rest`` (binary)."""
    raw, length = f"{record}_raw", f"{record}_length"
    df = df.withColumn(raw, F.col(data).cast("binary"))
    df = df.withColumn(length, object_length(F.col(raw)))
    cut = {
        record: F.when(F.col(length) > 0, F.substring(raw, F.lit(1), F.col(length)).cast("string")),
        rest: F.substring(raw, F.col(length) + 1, F.length(raw)),
    }
    return seal(df.withColumns(cut).drop(raw, length), [record, rest])


def only_white_space(data: Column) -> Column:
    return F.decode(data, "ISO-8859-1").rlike(WHITE_SPACE_ONLY)


def decode_object(df: DataFrame, text: str, schema: RecordSchema, prefix: str = "", plain: bool = False) -> DataFrame:
    """Decode the JSON object that is the whole of column ``text``.

    Adds ``{prefix}ok`` and one typed column per field.  A missing field, a wrong
    JSON type, an int out of range or a bare value for a union field gives ok =
    false and null fields.  ``plain`` also takes ordinary JSON: a missing field
    has its default, and a union's value may stand without its branch.
    """
    parsed = f"{prefix}_json"
    df = df.withColumn(parsed, F.from_json(F.col(text), "map<string,variant>", STANDARD_JSON))
    checks, values = [], {}
    for fld in schema.fields:
        node = F.try_element_at(F.col(parsed), F.lit(fld.name))
        bare_check, bare_value = _typed(node, "$", fld)
        if not fld.nullable:
            check, value = bare_check, bare_value
        else:
            branch_check, branch_value = _typed(node, f"$['{fld.type}']", fld)
            wrapped = F.schema_of_variant(node) == F.lit(f"OBJECT<{fld.type}: {VARIANT_TYPES[fld.type]}>")
            is_null = F.is_variant_null(node)
            check = node.isNotNull() & (is_null | (wrapped & branch_check))
            value = F.when(~is_null, branch_value)
            if plain:
                check, value = check | bare_check, F.when(bare_check, bare_value).otherwise(value)
        if plain and fld.has_default:
            present = F.array_contains(F.map_keys(parsed), fld.name)
            check, value = ~present | check, F.when(~present, F.lit(fld.default).cast(fld.spark_type)).otherwise(value)
        checks.append(F.coalesce(check, F.lit(False)))
        values[fld.name] = value
    ok = F.coalesce(F.col(parsed).isNotNull() & F.is_valid_utf8(text), F.lit(False))
    for check in checks:
        ok = ok & check
    df = df.withColumn(f"{prefix}ok", ok)
    df = df.withColumns({f"{prefix}{k}": F.when(F.col(f"{prefix}ok"), c) for k, c in values.items()})
    return seal(df.drop(parsed), [f"{prefix}ok", *[f"{prefix}{k}" for k in values]])


def decode_json(df: DataFrame, data: str, schema: RecordSchema, prefix: str = "", plain: bool = False) -> DataFrame:
    """Decode one Avro JSON record in column ``data`` (binary or text), as ``decode_object`` does.

    Anything but white space after the object fails too.
    """
    record, rest = f"{prefix}_record", f"{prefix}_rest"
    df = split_object(df, data, record, rest)
    df = df.withColumn(record, F.when(only_white_space(F.col(rest)), F.col(record)))
    return decode_object(df, record, schema, prefix, plain).drop(record, rest)
