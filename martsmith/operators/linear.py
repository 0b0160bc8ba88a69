"""Distributed solver for sparse linear systems with one DataFrame row per unknown.

Uses the Jacobi-preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), which
needs one pass over the matrix per iteration. Only three scalars per iteration reach the driver,
and they are collected as observed metrics while the state is checkpointed.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from martsmith.workspace import IterationCheckpointer, observe_metrics

log = logging.getLogger(__name__)


def solve(
    equations: DataFrame,
    off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system, adding a ``solution`` column to ``equations``.

    ``equations`` has one row per unknown: its ``id``, its ``diagonal`` entry and its right-hand
    side ``target``. ``off_diagonal`` computes the off-diagonal matrix-vector product: it takes
    the equations with a ``value`` column, returns ``(id, value)`` and may omit zeros. The solver
    converges when no absolute residual exceeds ``tolerance``.
    """
    zero = lit(0.0)
    residual = col("_residual")
    z = col("_guess")
    a_z = col("_guess_image")
    state = equations.withColumns(
        {
            "solution": zero,
            "_residual": col("target"),
            "_direction": zero,
            "_image": zero,
        }
    )
    checkpointer = IterationCheckpointer()
    prev_norm = None
    prev_alpha = None
    for step in range(max_steps):
        state = state.withColumn("_guess", residual / col("diagonal"))
        off_diag_df = off_diagonal(state.select(*equations.columns, z.alias("value")))
        matvec = residual + zeroifnull("value")
        state, observation = observe_metrics(
            state.join(off_diag_df, "id", "left")
            .withColumn("_guess_image", matvec)
            .drop("value"),
            worst=F.max(F.abs(residual)),
            norm=F.sum(residual * z),
            curvature=F.sum(a_z * z),
        )
        state = checkpointer.store(state)
        max_residual, norm, curvature = map(
            observation.get.get, ("worst", "norm", "curvature")
        )
        log.debug("step %d leaves a residual of %s", step, max_residual)
        if max_residual is None or max_residual <= tolerance:
            return state.select(*equations.columns, "solution")

        beta = norm / prev_norm if step else 0.0
        alpha = (
            norm / (curvature - beta * norm / prev_alpha) if step else norm / curvature
        )
        prev_norm, prev_alpha = norm, alpha
        direction = z + beta * col("_direction")  # z is the preconditioned residual
        a_direction = a_z + beta * col("_image")  # A @ direction, updated from A @ z
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * direction,
                "_residual": residual - alpha * a_direction,
                "_direction": direction,
                "_image": a_direction,
            }
        )
    raise ArithmeticError(f"no solution within {tolerance} after {max_steps} steps")
