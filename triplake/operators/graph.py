"""Zone flow graph: a damped random walk along trips (PageRank with dangling mass).

Nodes are zone IDs seen at either end of a trip; edge weights count trips from
pickup to drop-off. The score vector is found by power iteration, each step a
join of the current scores with the normalised edge list and a grouped sum. The
edge list is aggregated once (partial aggregation absorbs a hot zone) and
checkpointed; scores are stored every step so the plan stays short, and the
change is measured every ``check_every`` steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.session import cut_lineage

DAMPING = 0.85


def trip_edges(gold: DataFrame) -> DataFrame:
    """(src, dst, w): trips from pickup zone ``src`` to drop-off zone ``dst``."""
    return gold.groupBy(
        F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def zone_flow_rank(
    gold: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
    check_every: int = 10,
) -> DataFrame:
    """(location_id, score): the stationary distribution of the damped walk.

    score(b) = (1 - d) / N + d * (sum_a score(a) * w(a, b) / out(a) + dangling / N),
    where ``dangling`` is the total score of zones with no outgoing trips. Iterates
    until the L1 change over ``check_every`` steps is below ``tolerance`` (the error
    shrinks by the factor ``d`` per step), which gives well under 1e-6 relative
    accuracy.
    """
    edges = cut_lineage(trip_edges(gold))  # read three times below
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    transitions = cut_lineage(
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    )
    nodes = cut_lineage(
        edges.select(F.explode(F.array("src", "dst")).alias("location_id")).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    has_out = cut_lineage(out.select(F.col("src").alias("location_id")))
    scores = cut_lineage(nodes.withColumn("score", F.lit(1.0 / n)))
    previous = scores
    for step in range(1, max_iterations + 1):
        # Each step reads the stored scores twice (flow and dangling mass), so the
        # scores are stored every step; otherwise the plan would double per step.
        scores = cut_lineage(_step(scores, nodes, transitions, has_out, n, damping))
        if step % check_every == 0 or step == max_iterations:
            change = (
                scores.alias("u")
                .join(previous.alias("s"), "location_id")
                .agg(F.sum(F.abs(F.col("u.score") - F.col("s.score"))))
                .first()[0]
            )
            previous = scores
            if change is not None and change < tolerance:
                return scores
    raise RuntimeError(f"scores did not converge in {max_iterations} steps; allow more for damping {damping}")


def _step(scores: DataFrame, nodes: DataFrame, transitions: DataFrame, has_out: DataFrame, n: int, damping: float) -> DataFrame:
    """One power-iteration step of the damped walk."""
    dangling = (
        scores.join(has_out, "location_id", "left_anti").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
    )
    flow = (
        scores.join(transitions, scores["location_id"] == transitions["src"])
        .groupBy(F.col("dst").alias("location_id"))
        .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
    )
    return nodes.join(flow, "location_id", "left").select(
        "location_id",
        (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(n))).alias(
            "score"
        ),
    )
