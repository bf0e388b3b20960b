"""Property-based checks of the scalar expressions and report invariants. Each
property evaluates a whole batch of generated cases in one Spark job."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triplake.functions import expressions as X
from triplake.plans.frames import wide_rows

FAST = settings(max_examples=5, deadline=None)


@FAST
@given(st.lists(st.tuples(st.integers(-10**17, 10**17), st.integers(1, 10**12)), min_size=1, max_size=200))
def test_half_up_mean_is_exact(spark, cases):
    df = spark.createDataFrame(cases, "s long, n long")
    got = [r[0] for r in df.select(X.half_up_mean("s", "n")).collect()]
    for (s, n), value in zip(cases, got):
        exact = decimal.Decimal(s) / decimal.Decimal(n)
        want = exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert value == float(want), (s, n, value, want)


@FAST
@given(
    st.lists(
        st.tuples(
            st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2040, 1, 1)),
            st.integers(-5 * 86_400_000_000, 5 * 86_400_000_000),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_duration_floors_whole_second_difference(spark, cases):
    rows = [(start, start + dt.timedelta(microseconds=delta)) for start, delta in cases]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(X.duration_minutes("a", "b")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    for (a, b), minutes in zip(rows, got):
        seconds = math.floor((b - epoch).total_seconds()) - math.floor((a - epoch).total_seconds())
        assert minutes == seconds // 60


@FAST
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=200))
def test_money_sum_is_exact_for_cents(spark, cents):
    amounts = [c / 100 for c in cents]
    df = spark.createDataFrame([(a,) for a in amounts], "x double")
    got = df.agg(X.money_sum("x")).first()[0]
    assert got == decimal.Decimal(sum(cents)).scaleb(-2)


def test_revenue_reports_add_up_to_the_same_total(spark, sf001):
    from triplake.operators import reports

    wide = wide_rows(spark, sf001)

    def total(df):
        return sum(decimal.Decimal(r["revenue"].replace(",", "")) for r in df.collect())

    by_month = total(reports.revenue_by_month(wide))
    assert by_month == total(reports.revenue_by_payment(wide)) == total(reports.revenue_by_borough_pair(wide))
    assert by_month == wide.agg(X.money_sum("total_amount")).first()[0]
