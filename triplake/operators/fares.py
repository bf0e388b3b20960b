"""Fares that don't fit their trips, such as those with a slipped decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.approx import QUANTILE_ACCURACY


#: The step of infinite distances, above that of any other.
BEYOND = 1 << 20


def with_expected_fare(gold: DataFrame, factor: float = 4.0) -> DataFrame:
    """Gold rows plus ``expected_fare`` and ``fare_fits``.

    The expected fare is the median of all trips with the same rate code and about the same
    distance (steps of a quarter on the natural logarithm; infinite distances are a step of their own). Medians hardly move when a few fares
    are wrong, so the fares to be judged need no cleaning first. A fare fits within ``factor``
    times the expected one, upwards or downwards. A trip alone in its group always fits."""
    step = F.round(F.ln("trip_distance") * 4)
    about = gold.withColumn("_distance", F.when(step < float("inf"), step.cast("int")).otherwise(BEYOND))
    medians = about.groupBy(F.col("RatecodeID").alias("_code"), F.col("_distance").alias("_step")).agg(
        F.percentile_approx("fare_amount", 0.5, QUANTILE_ACCURACY).alias("expected_fare")
    )
    same = F.col("RatecodeID").eqNullSafe(F.col("_code")) & (F.col("_distance") == F.col("_step"))
    fits = F.col("fare_amount").between(F.col("expected_fare") / factor, F.col("expected_fare") * factor)
    return about.join(medians, same).select(*gold.columns, "expected_fare", fits.alias("fare_fits"))


def fare_errors(gold: DataFrame, factor: float = 4.0) -> DataFrame:
    """The gold rows whose fare doesn't fit, each with the fare that would."""
    return with_expected_fare(gold, factor).filter(~F.col("fare_fits")).drop("fare_fits")
