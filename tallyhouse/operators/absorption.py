"""Absorbing Markov chains: the probability of reaching a goal, and the share of it that passes through each state.

With the fundamental matrix N = (I - T)^-1, a walk visits state s an expected v[s] times and reaches the goal from
there with probability x[s]. The hitting probability of s is v[s] / N[s, s], so the probability of reaching the goal
via s is v[s] * x[s] / N[s, s]. This only requires column s of N, so states are partitioned across tasks and each
task computes its columns in blocks by iterating over the sparse transitions. N is never materialized.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every task holds all distinct transitions in memory. Larger chains are rejected rather than truncated.
MAX_TRANSITIONS = 20_000_000

MIN_STATES_PER_TASK = 64
BLOCK_CELLS = 1 << 19
STEPS_PER_EXTRAPOLATION = 8
CONVERGENCE_TOLERANCE = 1e-16


def compute_success_visit_shares(
    states: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Return the ``share`` of successful walks that visit each ``state``, or null shares if no walk succeeds.

    ``states`` has a string ``state``, its initial probability ``start`` and its probability ``goal`` of moving
    directly to the goal. ``transitions`` has ``origin``, ``target`` and the transition probability ``p``.
    Every walk must terminate. The cost is O(states * transitions), distributed across tasks.
    """
    if (transition_count := transitions.count()) > MAX_TRANSITIONS:
        raise ValueError(
            f"A chain of {transition_count} distinct moves does not fit in a task; merge similar states first."
        )
    num_partitions = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        1, min(num_partitions, math.ceil(states.count() / MIN_STATES_PER_TASK))
    )
    task_ids = F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))).alias("task")
    replicated_states = states.select(task_ids, "state", "start", "goal").repartition(
        num_tasks, "task"
    )
    replicated_transitions = transitions.select(
        task_ids, "origin", "target", "p"
    ).repartition(num_tasks, "task")
    cogrouped = replicated_states.groupBy("task").cogroup(
        replicated_transitions.groupBy("task")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _solve_state_partition(left, right, num_tasks),
        "state string, share double",
    )


def _solve_state_partition(
    states: pa.Table, transitions: pa.Table, num_tasks: int
) -> pa.Table:
    states = states.sort_by("state")
    start_probs = states["start"].to_numpy()
    goal_probs = states["goal"].to_numpy()
    num_states = states.num_rows
    origins, targets = (
        pc.index_in(transitions[column], states["state"]).to_numpy()
        for column in ("origin", "target")
    )
    sort_order = np.lexsort((targets, origins))
    targets, transition_probs = (
        targets[sort_order],
        transitions["p"].to_numpy()[sort_order],
    )
    unique_origins, offsets = np.unique(origins[sort_order], return_index=True)

    def apply_transition(vectors: np.ndarray) -> np.ndarray:
        result = np.zeros_like(vectors)
        result[:, unique_origins] = np.add.reduceat(
            vectors.take(targets, axis=1) * transition_probs, offsets, axis=1
        )
        return result

    (success_probs,) = _sum_neumann_series(apply_transition, goal_probs[None])
    state_indices = np.arange(states["task"][0].as_py(), num_states, num_tasks)
    block_size = max(
        1, BLOCK_CELLS // (len(sort_order) + STEPS_PER_EXTRAPOLATION * num_states)
    )
    joint_probs = []
    for block in np.split(
        state_indices, range(block_size, len(state_indices), block_size)
    ):
        visits = _sum_neumann_series(
            apply_transition, (block[:, None] == np.arange(num_states)).astype(float)
        )
        joint_probs.append(
            visits
            @ start_probs
            * success_probs[block]
            / visits[np.arange(len(block)), block]
        )
    shares = (
        np.clip(np.concatenate(joint_probs) / (start_probs @ success_probs), 0, 1)
        if start_probs @ success_probs
        else pa.nulls(len(state_indices), "float64")
    )
    return pa.table({"state": states["state"].take(state_indices), "share": shares})


def _sum_neumann_series(
    apply_transition: Callable[[np.ndarray], np.ndarray], vectors: np.ndarray
) -> np.ndarray:
    """Compute N times each row of ``vectors`` by summing the Neumann series until the residual is negligible.

    Chains with long absorption times converge slowly. Every few iterations, the solver extrapolates using the
    least-squares combination of recent terms, and accepts the result for rows where it more than halves the residual.
    """
    total, residual = np.zeros_like(vectors), vectors
    while np.abs(residual).max() > CONVERGENCE_TOLERANCE * vectors.max():
        terms = [residual]
        for _ in range(STEPS_PER_EXTRAPOLATION):
            terms.append(apply_transition(terms[-1]))
        basis = np.stack(terms[:-1], axis=2)
        residual_deltas = -np.diff(np.stack(terms, axis=2))
        weights = np.linalg.pinv(residual_deltas, 1e-10) @ terms[-1][:, :, None]
        new_residual = terms[-1] - (residual_deltas @ weights)[:, :, 0]
        improved = (
            np.abs(new_residual).max(axis=1, keepdims=True)
            < np.abs(terms[-1]).max(axis=1, keepdims=True) / 2
        )
        total += basis.sum(axis=2) + improved * (basis @ weights)[:, :, 0]
        residual = np.where(improved, new_residual, terms[-1])
    return total
