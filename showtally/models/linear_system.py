"""Solvers for symmetric positive definite linear systems with coefficients aggregated in Spark."""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from showtally.errors import NotConvergedError
from showtally.sources.scratch import delete_staged, stage_measured

# Maximum number of unknowns for a direct solve. At this size the dense matrix takes 32 MB.
MAX_DENSE_UNKNOWNS = 2048

_WORKING_COLUMNS = ("residual", "image", "direction", "direction_image")


def solve(
    coefficients: DataFrame, tolerance: Column, dense_unknowns: int = 0
) -> DataFrame:
    """Solve a linear system stored as one row per unordered pair of ``key`` and ``other_key``.

    Each row has a ``coefficient``; diagonal rows also have the right-hand side, ``target``.
    Returns the diagonal rows with ``solution`` added and ``coefficient`` renamed to ``diagonal``.
    Systems with at most ``dense_unknowns`` unknowns are solved directly on the driver; larger
    ones are solved iteratively on the cluster to ``tolerance``.
    """
    is_diagonal = col("key") == col("other_key")
    coefficients, metrics = stage_measured(
        coefficients, n_unknowns=count_if(is_diagonal)
    )
    unknowns = coefficients.filter(is_diagonal).drop("other_key")
    unknowns = unknowns.withColumnRenamed("coefficient", "diagonal")
    off_diagonal = coefficients.filter(~is_diagonal).select(
        "key", "other_key", "coefficient"
    )
    if 0 < metrics["n_unknowns"] <= dense_unknowns:
        return _solve_dense(unknowns, off_diagonal)

    symmetric_entries = off_diagonal.union(
        off_diagonal.select("other_key", "key", "coefficient")
    )

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        terms = symmetric_entries.join(vector, "key")
        return terms.selectExpr("other_key AS key", "coefficient * value AS value")

    return conjugate_gradient(unknowns, multiply_off_diagonal, tolerance)


def conjugate_gradient(
    unknowns: DataFrame,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: Column,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve ``diagonal * solution + multiply_off_diagonal(solution) = target`` for every ``key``.

    ``multiply_off_diagonal`` maps a vector of ``(key, value)`` rows to product terms with the same
    schema, which are summed per key. Iteration stops when no row's absolute residual exceeds
    ``tolerance``, a column expression evaluated per row.

    Uses the Chronopoulos and Gear (1989) variant with a Jacobi (diagonal) preconditioner. Both
    inner products are computed in the same pass, so each iteration stages the vectors only once.
    """
    zero = lit(0.0)
    state = unknowns.withColumns(
        {
            "solution": zero,
            "residual": col("target"),
            "direction": zero,
            "direction_image": zero,
        }
    )
    passthrough_aggs = [
        F.max(column).alias(column) for column in state.columns if column != "key"
    ]
    matvec = expr("max(residual) + coalesce(sum(value), 0D)").alias("image")
    previous_norm = alpha = previous_staged = None
    for iteration in itertools.count():
        if state.filter(F.abs("residual") > tolerance).isEmpty():
            return state.drop(*_WORKING_COLUMNS)
        if iteration == max_steps:
            raise NotConvergedError(
                f"the residual is still too large after {max_steps} steps"
            )
        terms = multiply_off_diagonal(
            state.selectExpr("key", "residual / diagonal AS value")
        )
        state, (norm, curvature) = stage_measured(
            state.unionByName(terms, allowMissingColumns=True)
            .groupBy("key")
            .agg(*passthrough_aggs, matvec),
            norm=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum(image * residual / diagonal)"),
        )
        if previous_staged is not None:
            delete_staged(previous_staged)
        previous_staged = state
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha if alpha else curvature)
        previous_norm = norm
        direction = expr(f"residual / diagonal + {beta!r}D * direction")
        direction_matvec = expr(f"image + {beta!r}D * direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "solution": col("solution") + alpha * direction,
                "residual": col("residual") - alpha * direction_matvec,
            }
        )


def _symmetric_matrix(
    keys: pyarrow.ChunkedArray,
    row_keys: pyarrow.ChunkedArray,
    column_keys: pyarrow.ChunkedArray,
    values: pyarrow.ChunkedArray,
) -> np.ndarray:
    """Build a dense symmetric matrix indexed by ``keys`` from coordinate (COO) entries."""
    rows, columns = (
        pyarrow.compute.index_in(axis_keys, keys).to_numpy()
        for axis_keys in (row_keys, column_keys)
    )
    matrix = np.zeros((len(keys), len(keys)))
    matrix[rows, columns] = matrix[columns, rows] = values.to_numpy()
    return matrix


def _solve_dense(unknowns: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    table = unknowns.toArrow().sort_by("key")
    matrix = _symmetric_matrix(table["key"], *off_diagonal.toArrow().columns)
    np.fill_diagonal(matrix, table["diagonal"].to_numpy())
    solution = np.linalg.solve(matrix, table["target"].to_numpy())
    return unknowns.sparkSession.createDataFrame(
        table.append_column("solution", [solution])
    )
