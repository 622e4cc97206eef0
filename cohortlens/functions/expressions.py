"""Column expressions with the exact semantics the jobs need.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Several obvious Spark functions give different answers:

* ``datediff`` counts calendar-date changes, not elapsed days; ``whole_days``
  floors the microsecond difference instead (23:59 elapsed is 0 days, one
  second before is -1).
* Plain division raises under ANSI mode and ``try_divide`` turns x/0 into null;
  ``ratio`` gives +/-infinity for x/0 and null for 0/0.
* ``least(null, cap)`` is ``cap``; ``cap_at`` keeps null as null.
* ``round`` rounds half up; ``round_half_even`` scales, rounds to the nearest
  even integer and unscales, as NumPy does.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions import taxonomy

MICROS_PER_DAY = 86_400_000_000


def as_timestamp(value) -> Column:
    """A timestamp-without-time-zone literal from a string, date or datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value).cast("timestamp_ntz")


def to_datetime(value) -> _dt.datetime:
    """Normalise a string, date or datetime parameter to a datetime."""
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.combine(value, _dt.time())


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (a long)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed days from start to end, rounded down; null if either is null."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


def day_moment(hour: Column) -> Column:
    """Hour of day -> night [0,6), morning [6,11), midday [11,14),
    afternoon [14,18); anything else, null included, is evening."""
    return (F.when((hour >= 0) & (hour < 6), "night")
            .when((hour >= 6) & (hour < 11), "morning")
            .when((hour >= 11) & (hour < 14), "midday")
            .when((hour >= 14) & (hour < 18), "afternoon")
            .otherwise("evening"))


DAY_MOMENTS = ["night", "morning", "midday", "afternoon", "evening"]
WEEK_MOMENTS = ["Monday-Thursday", "Friday-Sunday"]


def week_moment(weekday: Column) -> Column:
    """Weekday with Monday = 0: 0-3 -> Monday-Thursday, else Friday-Sunday."""
    return (F.when((weekday >= 0) & (weekday <= 3), "Monday-Thursday")
            .otherwise("Friday-Sunday"))


def binary_status(status: Column) -> Column:
    """'delivered' when the status is exactly 'delivered', else 'not_delivered'."""
    return (F.when(status.eqNullSafe(F.lit("delivered")), "delivered")
            .otherwise("not_delivered"))


def _literal_map(mapping: dict[str, str]) -> Column:
    pairs: list[Column] = []
    for key in sorted(mapping):
        pairs += [F.lit(key), F.lit(mapping[key])]
    return F.create_map(*pairs)


def large_category(raw: Column) -> Column:
    """Raw category -> large category; unlisted names and null pass through."""
    return F.coalesce(F.try_element_at(_literal_map(taxonomy.raw_to_large()), raw),
                      raw)


def main_category(raw: Column) -> Column:
    """Raw category -> home / electronics_and_multimedia / health_and_beauty,
    everything else (null included) -> other."""
    return F.coalesce(F.try_element_at(_literal_map(taxonomy.raw_to_main()), raw),
                      F.lit(taxonomy.MAIN_DEFAULT))


def summary_category(raw: Column) -> Column:
    """Large category restricted to the 17 summary columns; a null category or
    a name outside them becomes 'unknown'."""
    large = large_category(raw)
    return (F.when(large.isin(taxonomy.LARGE_CATEGORIES), large)
            .otherwise(F.lit(taxonomy.UNKNOWN_CATEGORY)))


def summary_payment_type(raw: Column) -> Column:
    """Payment type restricted to the 5 summary columns; null or unlisted
    types become 'not_defined'."""
    return (F.when(raw.isin(taxonomy.PAYMENT_TYPES), raw)
            .otherwise(F.lit(taxonomy.UNLISTED_PAYMENT_TYPE)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double: x/0 is signed infinity, 0/0 and nulls are null."""
    n = num.cast("double")
    d = den.cast("double")
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def cap_at(x: Column, limit: float) -> Column:
    """Values above ``limit`` become ``limit``; null stays null."""
    return F.when(x > F.lit(limit), F.lit(float(limit))).otherwise(x)


def round_half_even(x: Column, places: int) -> Column:
    """NumPy-style rounding of a double: scale, round half to even, unscale.
    Infinities and null pass through."""
    scale = float(10 ** places)
    d = x.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), d) \
        .otherwise(F.rint(d * scale) / scale)


def sum_money(x: Column) -> Column:
    """Exact decimal sum, 0 when nothing contributes, as decimal(18,2)."""
    return F.coalesce(F.sum(x), F.lit(0)).cast("decimal(18,2)")


def sum_columns(cols: Iterable[Column]) -> Column:
    cols = list(cols)
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out
