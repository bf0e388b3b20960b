"""Scalar column expressions: time parts, code labels, durations and formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.schemas import FLAG_DEFAULT, FLAG_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_text(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Hour (0-23), day of month and month (1-12) of a timestamp."""
    if isinstance(ts, str):
        return {"hour": F.expr(f"hour(`{ts}`)"), "day": F.expr(f"dayofmonth(`{ts}`)"), "month": F.expr(f"month(`{ts}`)")}
    return {"hour": F.hour(ts), "day": F.dayofmonth(ts), "month": F.month(ts)}


def decode_flag(flag: Column | str) -> Column:
    """Store-and-forward flag: exactly 'N' -> 'NO', exactly 'Y' -> 'YES', else 'Unknown'."""
    if isinstance(flag, str):
        branches = " ".join(f"WHEN `{flag}` = {sql_text(k)} THEN {sql_text(v)}" for k, v in FLAG_LABELS.items())
        return F.expr(f"CASE {branches} ELSE {sql_text(FLAG_DEFAULT)} END")
    flag = _col(flag)
    out = None
    for code, label in FLAG_LABELS.items():
        out = (F.when if out is None else out.when)(flag == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(FLAG_DEFAULT))


def cast_numeric(c: Column | str, type_name: str) -> Column:
    """Cast that truncates toward zero for integers and gives NULL when the value does
    not fit (instead of failing under ANSI mode)."""
    if isinstance(c, str):
        return F.expr(f"try_cast(`{c}` AS {type_name})")
    return _col(c).try_cast(type_name)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end: floor of the difference of whole epoch seconds
    over 60, wall clock without time zone. Negative when end is before start
    (-30 s gives -1)."""
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(f"try_cast(floor((unix_timestamp(`{end}`) - unix_timestamp(`{start}`)) / 60) AS INT)")
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.floor(seconds / F.lit(60)).try_cast("int")


def date_key(ts: Column | str) -> Column:
    """Calendar date of a timestamp as the integer yyyymmdd (2024-03-05 -> 20240305)."""
    if isinstance(ts, str):
        return F.expr(f"CAST(year(`{ts}`) * 10000 + month(`{ts}`) * 100 + dayofmonth(`{ts}`) AS INT)")
    ts = _col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def clock_hour(ts: str) -> F.Column:
    """Start of the clock hour of a wall-clock timestamp, without time zone."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Year, month, day and weekday of a date; ``week`` is the weekday, Sunday = 1."""
    d = _col(d)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "week": F.dayofweek(d)}


def decode_labels(code: Column | str, mapping: Mapping[int, str], default: str) -> Column:
    """Map integer codes to labels with a CASE chain; unmapped codes and NULL get ``default``.

    For a column name the chain is one SQL expression, built in a single call."""
    if isinstance(code, str):
        branches = " ".join(f"WHEN {int(k)} THEN {sql_text(v)}" for k, v in mapping.items())
        return F.expr(f"CASE `{code}` {branches} ELSE {sql_text(default)} END")
    code = _col(code)
    out = None
    for key, label in mapping.items():
        out = (F.when if out is None else out.when)(code == F.lit(key), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def surrogate_key() -> Column:
    """A 64-bit key unique within one run; not consecutive, depends on partitioning."""
    return F.monotonically_increasing_id()


def exact_decimal(amount: Column | str) -> Column:
    """A money amount with at most two decimals as an exact decimal(18,2)."""
    return _col(amount).try_cast("decimal(18,2)")


def cents(amount: Column | str) -> Column:
    """A money amount with at most two decimals as whole cents (a long); NULL for
    NaN, infinities and NULL. Summing cents is exact and stays on fast long
    arithmetic (a long holds sums up to about 9e16 dollars)."""
    if isinstance(amount, str):
        return F.expr(f"try_cast(round(`{amount}` * 100) AS BIGINT)")
    return F.round(_col(amount) * F.lit(100)).try_cast("long")


def money_sum(amount: Column | str) -> Column:
    """Exact sum of money amounts with at most two decimals, as decimal(18,2)."""
    return (F.sum(cents(amount)).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def format_amount(amount: Column | str) -> Column:
    """Text with comma thousands separators and two decimals, such as '1,234,567.50'."""
    return F.format_number(_col(amount), 2)


def rounded_ratio(a: Column | str, b: Column | str, places: int = 2) -> Column:
    """a / b rounded half up; NULL when b is zero or NULL."""
    return F.round(F.try_divide(_col(a), _col(b)), places)


def half_up_mean(total: Column | str, count: Column | str) -> Column:
    """Exact mean of integers (``total`` over ``count``) rounded half up (away from
    zero) to two decimals, as a double. NULL when ``count`` is 0.

    Uses exact integer arithmetic (as decimals), so no intermediate rounding can move
    the result and large sums cannot overflow.
    """
    total = _col(total).cast("decimal(38,0)")
    count = _col(count).cast("decimal(38,0)")
    numerator = F.abs(total) * F.lit(200) + count
    denominator = count * F.lit(2)
    # Floor division on integers held as decimals (no overflow, no binary rounding):
    # numerator - pmod is an exact multiple of the denominator.
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed / F.lit(100)).cast("double"))


def unit_suffix(value: Column | str, unit: str) -> Column:
    """Shortest decimal text of a number (at least one digit after the point) followed
    by ``unit``: 13.8 -> '13.8 MINS', 12.0 -> '12.0 MINS'. NULL stays NULL."""
    return F.concat(_col(value).cast("double").cast("string"), F.lit(unit))
