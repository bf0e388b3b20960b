"""Alerts for senders of trip files that have stopped delivering.

Each sender's latest delivery is kept as keyed state with an event-time timer. The clock is the latest landing time of
any sender's delivery, so an alert is raised as soon as others have delivered past its time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from triplake.operators.deliveries import sender_names
from triplake.streaming.deliveries import read_batches, write_batch
from triplake.streaming.landing import arrival_stream

SILENCE_DAYS = 30
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # The state is one number for each sender.
    "spark.sql.shuffle.partitions": "4",
}


class SilenceAlerts(StatefulProcessor):
    """Per sender: a row when a silence is noticed and one when it ends. Times are microseconds."""

    def __init__(self, days: int) -> None:
        self.limit = timedelta(days=days) // timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "landed long")

    def timer(self, landed: int) -> int:
        # The watermark trails the clock by a millisecond, so it reaches this time once the clock is past it.
        return (landed + self.limit) // 1000

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.latest.get()[0] if self.latest.exists() else None
        last = known
        for landed in sorted({row.landed for row in rows}):
            if last is not None and landed - last > self.limit:
                yield Row(sender=key[0], since=last, resumed=landed)
            last = landed if last is None else max(last, landed)
        if last != known:
            if known is not None:
                self.handle.deleteTimer(self.timer(known))
            self.latest.update((last,))
            self.handle.registerTimer(self.timer(last))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield Row(sender=key[0], since=self.latest.get()[0], resumed=None)

    def close(self) -> None:
        pass


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings that a query with timers takes over when it starts."""
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def watch_senders(
    spark: SparkSession, landing_dir: str, uploads: DataFrame, out_dir: str, checkpoint_dir: str, days: int = SILENCE_DAYS
) -> None:
    """Process all deliveries announced since the last call, then stop. The log must announce them in landing order; one that
    landed before the clock of earlier batches is left out. ``uploads`` names each delivery's sender."""
    landed = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, landed_at)")
    arrivals = (
        arrival_stream(spark, landing_dir)
        .join(sender_names(uploads), "file_id", "left")
        .select("sender", landed.alias("landed"), F.timestamp_micros(landed).alias("clock"))
        .filter("landed IS NOT NULL")
        .withWatermark("clock", "1 millisecond")
    )
    alerts = arrivals.groupBy("sender").transformWithState(
        SilenceAlerts(days), "sender string, since long, resumed long", outputMode="Append", timeMode="EventTime"
    )

    def store(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, out_dir, batch_id)

    with _state_settings(spark):
        query = alerts.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def read_silences(spark: SparkSession, out_dir: str, days: int = SILENCE_DAYS) -> DataFrame:
    """One row per silence noticed so far; ``resumed_at`` is NULL while it lasts."""

    def time(micros: str):
        return F.expr(f"timestampadd(MICROSECOND, {micros}, {EPOCH})")

    silences = read_batches(spark, out_dir).groupBy("sender", "since").agg(F.max("resumed").alias("resumed"))
    since = time("since")
    return silences.select(
        "sender", since.alias("silent_since"), (since + F.expr(f"INTERVAL {int(days)} DAYS")).alias("alert_at"), time("resumed").alias("resumed_at")
    )
