"""Text renderings of records: printed lines and JSON lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed form of an event: the event class's toString layout.
EVENT_LINE_FORMAT = "MyEvent{id='%s', value=%d, timestamp=%d}"


def event_line(id_col: Column | str, value_col: Column | str, ts_col: Column | str) -> Column:
    """``MyEvent{id='A', value=100, timestamp=1699999995000}``; a null id prints as null."""
    return F.format_string(EVENT_LINE_FORMAT, id_col, value_col, ts_col)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def row_line(*cols: Column | str, kind: str = "+I") -> Column:
    """Changelog-style line ``+I[v1, v2, ...]`` showing every value, nulls as null."""
    parts = [_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.concat(F.lit(f"{kind}["), F.concat_ws(", ", *parts), F.lit("]"))


def json_line(fields: dict[str, Column]) -> Column:
    """One compact JSON object with the given keys in order; nulls written as null."""
    return F.to_json(
        F.struct(*[c.alias(name) for name, c in fields.items()]),
        {"ignoreNullFields": "false"},
    )


def booking_json_line(ref: Column | str, date: Column | str, amount: Column | str) -> Column:
    """JSON line of a booking: date with six fraction digits, amount as a JSON integer."""
    r = F.col(ref) if isinstance(ref, str) else ref
    d = F.col(date) if isinstance(date, str) else date
    a = F.col(amount) if isinstance(amount, str) else amount
    return json_line(
        {
            "book_ref": r,
            "book_date": F.date_format(d, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
            "total_amount": a,
        }
    )
