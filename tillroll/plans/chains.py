"""Hitting probabilities for absorbing Markov chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import IterationCheckpointer

_TOLERANCE = 1e-14
_MAX_ROUNDS = 64


def compute_hitting_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    """Return each ``state`` with its ``probability`` of reaching ``target``.

    ``transitions`` has columns ``state``, ``next`` and ``chance``, and is read several times. A
    state with no outgoing transitions is absorbing, and every state must be able to reach one.

    Self-loops do not affect hitting probabilities, so they are removed and the remaining
    transitions renormalized. Each iteration then squares the transition matrix, doubling the steps
    covered, so even a chain that takes a billion steps to absorb converges in about 30 iterations.
    """
    states = transitions.select(
        col("state").alias("next"), lit(True).alias("goes_on")
    ).distinct()
    next_state = when(col("goes_on") | (col("next") == target), col("next")).alias(
        "next"
    )
    matrix = join_dimension(transitions, states, ["next"], "left").select(
        "state", next_state, "chance"
    )
    checkpointer = IterationCheckpointer("chain")
    for _ in range(_MAX_ROUNDS):
        matrix = checkpointer.store(_remove_self_loops(matrix))
        transient_mass = (
            matrix.filter(col("next") != target).agg(F.sum("chance")).first()[0]
        )
        if (transient_mass or 0) <= _TOLERANCE:
            hit_probability = when(col("next") == target, col("chance")).otherwise(0.0)
            return matrix.groupBy("state").agg(
                F.sum(hit_probability).alias("probability")
            )
        matrix = _square_transition_matrix(matrix)
    raise ValueError("some walks never end")


def _remove_self_loops(matrix: DataFrame) -> DataFrame:
    outgoing = matrix.filter(~col("state").eqNullSafe(col("next"))).groupBy(
        "state", "next"
    )
    outgoing = outgoing.agg(F.sum("chance").alias("chance"))
    totals = outgoing.groupBy("state").agg(F.sum("chance").alias("total"))
    probability = (col("chance") / col("total")).alias("chance")
    return join_dimension(outgoing, totals, ["state"]).select(
        "state", "next", probability
    )


def _square_transition_matrix(matrix: DataFrame) -> DataFrame:
    joined = join_dimension(
        matrix, matrix.toDF("next", "after", "then"), ["next"], "left"
    )
    return joined.select(
        "state",
        when(col("then").isNull(), col("next")).otherwise(col("after")).alias("next"),
        (col("chance") * coalesce("then", lit(1.0))).alias("chance"),
    )
