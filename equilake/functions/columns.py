"""Scalar Column builders: sessions, date parts, JSON typing and coercions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from equilake import market

# ISO local time: date, 'T' or space, time, optional fraction; no zone.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

_NUMBER_TYPE = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _micros_of_day(t) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000


def trading_session(ts: Column | str) -> Column:
    """MORNING, AFTERNOON, ATC or AFTER_HOURS from the time of day of ``ts``.

    Compared to the microsecond; the closing auction is tested first because
    it lies inside the afternoon session. Weekdays are not checked.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    tod = (
        F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )

    def between(span):
        return (tod >= _micros_of_day(span[0])) & (tod <= _micros_of_day(span[1]))

    return (
        F.when(between(market.CLOSING_AUCTION), "ATC")
        .when(between(market.MORNING), "MORNING")
        .when(between(market.AFTERNOON), "AFTERNOON")
        .otherwise("AFTER_HOURS")
    )


def in_trading_hours(ts: Column) -> Column:
    """True when ``ts`` falls inside the morning or afternoon session."""
    return trading_session(ts) != F.lit("AFTER_HOURS")


def date_parts(ts: Column) -> dict[str, Column]:
    """Partition columns year, month and day of a timestamp."""
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def priority_rank(source: Column, priority: Sequence[str] = market.SOURCE_PRIORITY) -> Column:
    """0 for the first source in ``priority``, 1 for the next, ...; others last."""
    expr = F.when(source == priority[0], 0)
    for i, name in enumerate(priority[1:], start=1):
        expr = expr.when(source == name, i)
    return expr.otherwise(len(priority))


def iso_local_timestamp(text: Column) -> Column:
    """Parse ISO local time text ('T' or space, optional fraction) to timestamp_ntz."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))


# JSON typing over VARIANT values ------------------------------------------------


def json_field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path, SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_object(v: Column) -> Column:
    return F.coalesce(_type_of(v).startswith("OBJECT"), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(_type_of(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    return F.coalesce(_type_of(v).rlike(_NUMBER_TYPE), F.lit(False))


def is_json_integer(v: Column) -> Column:
    """A JSON number without a fractional part."""
    as_double = F.try_variant_get(v, "$", "double")
    return is_json_number(v) & (as_double == F.floor(as_double))


def json_string(v: Column, path: str = "$") -> Column:
    """Text of a JSON string at ``path``; NULL for other JSON types."""
    node = json_field(v, path)
    return F.when(is_json_string(node), F.try_variant_get(node, "$", "string"))


def json_double(v: Column, path: str = "$") -> Column:
    """A JSON number at ``path`` as double; NULL for text, absent or other types."""
    node = json_field(v, path)
    return F.when(is_json_number(node), F.try_variant_get(node, "$", "double"))


def json_integer(v: Column, path: str = "$") -> Column:
    """A JSON number at ``path`` truncated to bigint; NULL otherwise."""
    return _double_to_long(json_double(v, path))


def lenient_double(v: Column, path: str) -> Column:
    """A JSON number or numeric text at ``path`` as double; anything else NULL."""
    node = json_field(v, path)
    text = F.trim(F.try_variant_get(node, "$", "string"))
    return F.when(is_json_number(node), F.try_variant_get(node, "$", "double")).when(
        is_json_string(node) & text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
        text.try_cast("double"),
    )


def lenient_long(v: Column, path: str) -> Column:
    """As :func:`lenient_double`, truncated toward zero to bigint."""
    return _double_to_long(lenient_double(v, path))


def _double_to_long(d: Column) -> Column:
    return F.when(F.abs(d) < F.lit(9.2e18), F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))).cast(
        "bigint"
    )
