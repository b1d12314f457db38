"""Solve ``x = b + Mx`` for a sparse matrix M whose columns each sum to less than 1.

The *residual* of an approximate solution is ``b + Mx - x``. Plain fixed-point iteration repeatedly
adds it to x and multiplies it by M. When values oscillate between two nodes, as they do for
commutes, convergence takes over a hundred passes. This solver instead multiplies the residual by M
twelve times per cycle, then adds the linear combination of those step vectors that minimizes the
residual (reduced rank extrapolation; Sidi, 2008). This takes a third as many passes. The step
vectors stay distributed; only their inner products are collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.joins import KeyedRows, fits_broadcast
from tripledger.operators.lineage import checkpoint, measure, spool
from tripledger.sources.scratch import IterationCleaner

_PASSES_PER_CYCLE = 12
_STEP_COLUMNS = [f"step_{index}" for index in range(_PASSES_PER_CYCLE + 1)]
# Disable extrapolation after a cycle that leaves at least this fraction of the residual.
_STALL_RATIO = 0.9


def solve_fixed_point(
    matrix: DataFrame, base: DataFrame, tolerance: float
) -> DataFrame:
    """Return the ``value`` of x for each ``id``, with a relative residual of at most ``tolerance``.

    ``base`` holds b as one ``value`` of at least 1 per ``id``. ``matrix`` holds the ``share`` of an
    ``id``'s value that propagates to a ``target_id``; each id's shares must sum to less than 1.
    """
    initial = measure(
        base.select("id", F.lit(0.0).alias("value"), base["value"].alias("residual"))
    )
    if initial.count == 0:
        return initial.rows.drop("residual")
    weights = KeyedRows(spool(matrix.select("id", "target_id", "share")), "id")

    abs_residual = F.abs("residual")
    state = initial.rows
    previous_norm = float("inf")
    extrapolate = True
    cleaner = IterationCleaner()
    while True:
        with cleaner.next():
            basis = _build_krylov_basis(state, weights, fits_broadcast(initial))
        state = _update_solution(
            basis,
            (
                _solve_step_coefficients(basis)
                if extrapolate
                else np.ones(_PASSES_PER_CYCLE)
            ),
        )
        max_rel_residual, residual_norm = state.agg(
            F.max(abs_residual / F.greatest("value", F.lit(1.0))), F.sum(abs_residual)
        ).first()
        if max_rel_residual <= tolerance:
            return state.drop("residual")
        # Unit coefficients give plain iteration, which is slower but always converges.
        extrapolate = extrapolate and residual_norm < _STALL_RATIO * previous_norm
        previous_norm = residual_norm


def _build_krylov_basis(
    state: DataFrame, weights: KeyedRows, use_broadcast: bool
) -> DataFrame:
    """Return the current values with one column per Krylov vector: the residual r, Mr, and so on."""
    step = state.select("id", "residual")
    long_df = state.toDF("id", "value", _STEP_COLUMNS[0]).unpivot(
        "id", None, "column", "amount"
    )
    for name in _STEP_COLUMNS[1:]:
        by_target = weights.join(step, use_broadcast).groupBy(
            F.col("target_id").alias("id")
        )
        step = checkpoint(
            by_target.agg(F.sum(F.col("share") * F.col("residual")).alias("residual"))
        )
        long_df = long_df.union(step.select("id", F.lit(name), "residual"))
    wide_df = (
        long_df.groupBy("id").pivot("column", ["value", *_STEP_COLUMNS]).sum("amount")
    )
    return checkpoint(wide_df.fillna(0.0, _STEP_COLUMNS))


def _compute_gram_matrix(basis: DataFrame) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(_STEP_COLUMNS)), 2))
    # Normalize by the estimated solution so that a few hub nodes do not dominate the fit.
    scale = F.greatest(sum(map(F.col, ["value", *_STEP_COLUMNS])), F.lit(1.0))
    inner_products = basis.withColumn("scale", scale).selectExpr(
        *(f"sum({_STEP_COLUMNS[i]} * {_STEP_COLUMNS[j]} / scale)" for i, j in pairs)
    )
    gram = np.empty((len(_STEP_COLUMNS), len(_STEP_COLUMNS)))
    for (i, j), product in zip(pairs, inner_products.first(), strict=True):
        gram[i, j] = gram[j, i] = product
    return gram


def _solve_step_coefficients(basis: DataFrame) -> np.ndarray:
    """Return coefficients for all steps but the last, minimizing the residual by least squares."""
    gram = _compute_gram_matrix(basis)
    # Adding a step to the solution subtracts it from the residual and adds the next step.
    difference = np.eye(_PASSES_PER_CYCLE + 1, _PASSES_PER_CYCLE) - np.eye(
        _PASSES_PER_CYCLE + 1, _PASSES_PER_CYCLE, k=-1
    )
    normal_matrix = difference.T @ gram @ difference
    rhs = difference.T @ gram[:, 0]
    norms = np.sqrt(np.maximum(np.diag(normal_matrix), 0))
    norms[norms == 0] = 1
    scaled_matrix = normal_matrix / np.outer(norms, norms)
    return np.linalg.lstsq(scaled_matrix, rhs / norms, rcond=1e-13)[0] / norms


def _update_solution(basis: DataFrame, coefficients: np.ndarray) -> DataFrame:
    def weighted_sum(columns: list[str]) -> Column:
        return sum(
            float(coef) * F.col(name)
            for coef, name in zip(coefficients, columns, strict=True)
        )

    delta = weighted_sum(_STEP_COLUMNS[:-1])
    propagated = weighted_sum(_STEP_COLUMNS[1:])
    residual = F.col(_STEP_COLUMNS[0]) - delta + propagated
    return basis.select(
        "id", (F.col("value") + delta).alias("value"), residual.alias("residual")
    )
