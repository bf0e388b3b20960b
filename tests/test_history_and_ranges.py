"""Lookups with history, numbering and totals over sorted ranges, and exact quartiles, against plain versions."""

from __future__ import annotations

import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from triplake.operators import audits, history, ranges


def test_history_follows_changed_new_and_removed_rows(spark):
    schema = "id int, name string"
    one = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "gone")], schema)
    two = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (5, "new")], schema)
    three = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "new")], schema)
    versions = history.next_version(history.next_version(history.first_version(one), two, "id", "2024-02-01"), three, "id", "2024-03-01")
    feb, mar = datetime(2024, 2, 1), datetime(2024, 3, 1)
    assert {tuple(r) for r in versions.collect()} == {
        (1, "a", None, None), (2, "b", None, feb), (2, "B", feb, mar), (2, "b", mar, None), (3, None, None, mar), (3, "c", mar, None), (4, "gone", None, feb), (5, "new", feb, None),
    }
    trips = [(2, 4, datetime(2024, 1, 31, 23, 59, 59)), (2, 4, feb), (2, 9, mar), (None, 5, mar)]
    rows = history.as_of_join(spark.createDataFrame(trips, "a int, b int, at timestamp_ntz"), versions, "id", {"a": "x", "b": "y"}, "at", ["name"])
    assert sorted((tuple(r)[2:] for r in rows.collect()), key=str) == sorted([(trips[0][2], "b", "gone"), (feb, "B", None), (mar, "b", None), (mar, None, "new")], key=str)


def test_numbers_do_not_depend_on_division(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(40), rng.choice(["a", "B", "b ", None])) for _ in range(700)]
    order = [F.col("n"), F.col("t").asc_nulls_last()]
    found = [
        sorted(map(tuple, ranges.number_rows(spark.createDataFrame(rows, "n int, t string").repartition(parts), order, "place").collect())) for parts in (1, 9)
    ]
    assert found[0] == found[1] == [(i, *row) for i, row in enumerate(sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "")), 1)]


def test_quartiles_and_outliers(spark):
    rng = random.Random(2)
    columns = {
        "a": [rng.choice([1.0, 2.5, -7.0, 400.0, math.nan, None]) for _ in range(301)], "b": [float(i * i) for i in range(300)] + [math.inf],
        "c": [None] * 301, "d": [math.inf] * 200 + [0.0] * 101,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    for row in audits.column_outlier_profile(df, columns).collect():
        values = sorted(v for v in columns[row.column_name] if v is not None and not math.isnan(v))
        if not values:
            assert tuple(row)[1:] == (0, None, None, None, None, None)
            continue
        q = [next(v for i, v in enumerate(values, 1) if 4 * i >= k * len(values)) for k in (1, 2, 3)]
        reach = 1.5 * (q[2] - q[0])
        out = (None, None) if math.inf in q else (sum(v < q[0] - reach for v in values), sum(v > q[2] + reach for v in values))
        assert tuple(row)[1:] == (len(values), *q, *out)
