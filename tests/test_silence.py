"""Alerts for silent senders, over deliveries that the test makes up."""

from __future__ import annotations

from datetime import datetime, timedelta

from triplake.streaming import landing, silence

START = datetime(2024, 1, 1, 12)


def test_alerts_come_once_the_clock_is_past_their_time_and_survive_restarts(spark, scratch):
    uploads = spark.createDataFrame([(1, "Ash_a.csv"), (2, "ASH_b.csv"), (3, "elm_a.csv"), (4, "elm_b.csv"), (5, "ash_c.csv")], "file_id long, upload_name string")
    alert, second = START + timedelta(days=30), timedelta(seconds=1)

    def deliver(*arrivals):
        rows = [(file_id, at, None, "parquet") for file_id, at in arrivals]
        landing.announce(spark.createDataFrame(rows, landing.ARRIVALS_SCHEMA), scratch)
        silence.watch_senders(spark, scratch, uploads, f"{scratch}/alerts", f"{scratch}/checkpoint")
        return sorted(map(tuple, silence.read_silences(spark, f"{scratch}/alerts").collect()), key=str)

    # Two deliveries at one instant count as one; exactly 30 days later nobody is silent yet.
    assert deliver((1, START), (2, START), (3, alert)) == []
    # A delivery without an upload name, at the clock's own time, isn't late.
    assert deliver((9, alert)) == []
    ash = ("ash", START, alert)
    assert deliver((4, alert + second)) == [(*ash, None)]
    assert deliver((5, alert + 2 * second)) == [(*ash, alert + 2 * second)]
    later = alert + timedelta(days=31)
    assert deliver((3, later)) == sorted(
        [
            (*ash, alert + 2 * second),
            ("ash", alert + 2 * second, alert + 2 * second + timedelta(days=30), None),
            ("elm", alert + second, alert + second + timedelta(days=30), later),
            (None, alert, alert + timedelta(days=30), None),
        ],
        key=str,
    )
