"""Compute expected visits in an absorbing Markov chain by sparse state elimination.

Given the transition matrix Q of the transient states, the fundamental matrix N = (I - Q)^-1 holds
the expected visits to each state from every starting state. N is dense, but its diagonal can be
computed from a sparse subset of entries: for each transition i -> j, the expected visits to i
starting from j, stored in the ``back`` column (Takahashi, Fagan and Chin, 1973).

Each pass eliminates the least connected states and replaces paths through them with direct
transitions. The remaining block is inverted in a single task. Back substitution then runs over the
passes in reverse to recover the entries of the eliminated states. Only transitions are stored, and
the result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from leadledger.functions.aggregates import sums_or_zero
from leadledger.operators.joins import skew_join, union_by_name
from leadledger.sources.scratch import materialize

# A dense matrix for this many states takes 32 MiB.
BLOCK_STATES = 2_048

_TRANSITION_KEYS = ["origin", "target"]


def solve_absorbing_chain(
    counts: DataFrame, goal: str, max_block_states: int = BLOCK_STATES
) -> DataFrame:
    """Return each starting ``state``'s expected ``visits`` to itself and ``success`` probability.

    ``counts`` holds the observed transition ``count`` per ``origin`` and ``target``, and is read
    several times. A transition to ``goal`` ends in success, and one to a null target in failure.
    ``max_block_states`` does not affect the result. Few passes are needed as long as no more than
    that many states are densely connected.
    """
    origin_totals = materialize(
        counts.groupBy("origin").agg(F.sum("count").alias("traffic")), "traffic"
    )
    observed = skew_join(counts, origin_totals, ["origin"], ["target"]).dropna(
        subset="target"
    )
    # Add zero-weight transitions so that N[state, state] and N[state, goal] are computed.
    placeholders = origin_totals.select(
        explode(array("origin", lit(goal))).alias("origin"),
        col("origin").alias("target"),
    )
    transitions = _sum_by_transition(
        "weight",
        observed.selectExpr(*_TRANSITION_KEYS, "count / traffic AS weight"),
        placeholders,
    )

    passes, num_states = [], origin_totals.count()
    while num_states > max_block_states:
        eliminated = materialize(
            _select_states_to_eliminate(transitions, goal), "removed-states"
        )
        bypasses = materialize(
            _build_bypass_transitions(transitions, eliminated), "detours"
        )
        for key in _TRANSITION_KEYS:
            transitions = skew_join(
                transitions,
                eliminated.selectExpr(f"via AS {key}"),
                [key],
                _TRANSITION_KEYS,
                "left_anti",
            )
        bypass_weights = bypasses.selectExpr(
            *_TRANSITION_KEYS, "inward * stays * out AS weight"
        )
        transitions = _sum_by_transition("weight", transitions, bypass_weights)
        passes.append((eliminated, bypasses))
        num_states -= eliminated.count()

    entries = _sum_by_transition("back", _invert_block(transitions))
    for eliminated, bypasses in reversed(passes):
        entries = _sum_by_transition(
            "back", entries, *_back_substitute(eliminated, bypasses, entries)
        )
    return (
        entries.filter(col("target") != goal)
        .groupBy(col("target").alias("state"))
        .agg(
            F.sum(when(col("origin") == col("target"), col("back"))).alias("visits"),
            F.sum(when(col("origin") == goal, col("back"))).alias("success"),
        )
    )


def _sum_by_transition(value_col: str, *dfs: DataFrame) -> DataFrame:
    return materialize(
        union_by_name(dfs).groupBy(*_TRANSITION_KEYS).agg(*sums_or_zero(value_col)),
        "chain",
    )


def _select_states_to_eliminate(transitions: DataFrame, goal: str) -> DataFrame:
    """Select an independent set of states (``via``) with less estimated fill-in than any neighbor.

    Fill-in is estimated as in-degree times out-degree, with ties broken by hash. ``stays`` is the
    expected number of consecutive visits once a state is entered.
    """
    edges = transitions.filter(
        expr("origin <> target") & ~lit(goal).isin(*map(col, _TRANSITION_KEYS))
    )
    endpoints = transitions.selectExpr(
        "stack(2, origin, 1, 0, target, 0, 1) AS (via, outs, ins)",
        "if(origin = target, weight, 0) AS loop",
    )
    states = endpoints.groupBy("via").agg(
        expr(
            "struct(sum(outs) * sum(ins) AS detours, xxhash64(via) AS draw, via) AS rank"
        ),
        expr("try_divide(1, 1 - max(loop)) AS stays"),
    )
    states = materialize(states.filter(col("via") != goal), "states")
    for key in _TRANSITION_KEYS:
        ranks = states.selectExpr(f"via AS {key}", f"rank AS {key}_rank")
        edges = skew_join(
            edges, ranks, [key], _TRANSITION_KEYS, "inner", key_source=transitions
        )
    retained = edges.selectExpr(
        "greatest(origin_rank, target_rank).via AS via"
    ).distinct()
    return states.join(retained, "via", "left_anti").drop("rank")


def _build_bypass_transitions(
    transitions: DataFrame, eliminated: DataFrame
) -> DataFrame:
    """Return two-hop paths through eliminated states, with their ``inward`` and ``out`` weights."""
    edges = transitions.filter("origin <> target")
    incoming = edges.selectExpr("origin", "target AS via", "weight AS inward")
    outgoing = edges.selectExpr("origin AS via", "target", "weight AS out")
    into_eliminated = skew_join(incoming, eliminated, ["via"], ["origin"], "inner")
    return into_eliminated.join(
        skew_join(outgoing, eliminated, ["via"], ["target"], "left_semi"), "via"
    )


def _invert_block(transitions: DataFrame) -> DataFrame:
    """Compute each transition's entry of N by dense inversion. The block must fit in one task."""

    def invert(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [block["origin"].to_numpy(), block["target"].to_numpy()]
        )
        states, indices = np.unique(endpoints, return_inverse=True)
        origins, targets = np.split(indices, 2)
        matrix = np.eye(len(states))
        matrix[origins, targets] -= block["weight"].to_numpy()
        entries = np.linalg.inv(matrix)[targets, origins].clip(min=0)
        return block.select(["origin", "target"]).append_column(
            "back", pa.array(entries)
        )

    single_group = transitions.groupBy(lit("block"))
    return single_group.applyInArrow(
        invert, "origin string, target string, back double"
    )


def _back_substitute(
    eliminated: DataFrame, bypasses: DataFrame, entries: DataFrame
) -> list[DataFrame]:
    """Return terms summing to N's entries for transitions to, from and within eliminated states."""
    contributions = skew_join(
        bypasses, entries, _TRANSITION_KEYS, ["via"], "inner"
    ).selectExpr(
        """stack(3,
            origin, via, stays * out * back,
            via, target, back * inward * stays,
            via, via, stays * out * back * inward * stays
        ) AS (origin, target, back)"""
    )
    return [
        contributions,
        eliminated.selectExpr("via AS origin", "via AS target", "stays AS back"),
    ]
