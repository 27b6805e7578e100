"""Weighted least squares for additive fixed-effects models, with one effect per factor level.

The highest-cardinality factor is *absorbed*: its effects are the group means of the residuals from
the other factors, so they drop out of the normal equations (the Frisch-Waugh-Lovell theorem). The
remaining system is checkpointed as a sum of sparse outer products and solved by conjugate gradients.
Each iteration is a read-only pass over those products that returns one value per remaining level.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.runtime import checkpointed, create_local_df

EFFECTS_SCHEMA = "factor string, level string, effect double"

_NEGLIGIBLE = 1e-10
# Stop when the squared error can fall by at most this fraction of the target's sum of squares.
_TOLERANCE = 1e-24


def fit_effects(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    weight: str = "1",
    preconditioner_entries: int = 1 << 21,
) -> DataFrame:
    """Fit an effect for each level of ``factors``. Levels are cast to strings, and null is a level.

    If the least-squares solution is not unique, one is returned; all have the same fitted values.
    ``df`` is read several times, so it should be cheap to compute. The solver uses a block-diagonal
    preconditioner with ``preconditioner_entries`` entries in total. Larger blocks reduce the number
    of iterations without changing the fit.
    """
    observations = df.selectExpr(
        *[f"string({factor}) AS {factor}" for factor in factors],
        f"double({target}) AS _target",
        f"double({weight}) AS _weight",
    )
    count_exprs = [f"count(DISTINCT {factor})" for factor in factors]
    sum_of_squares, *cardinalities = observations.selectExpr(
        "sum(_weight * _target * _target)", *count_exprs
    ).first()
    *other_factors, absorbed = [
        factor for _, factor in sorted(zip(cardinalities, factors))
    ]

    # A term uniquely identifies a level: "factor=level", or just "factor" for the null level.
    terms = ", ".join(
        f"concat_ws('=', '{factor}', {factor})" for factor in other_factors
    )
    encoded = observations.selectExpr(
        absorbed, "_target", "_weight", f"array({terms}) AS terms"
    )
    levels = (
        encoded.select(F.explode("terms").alias("term"), "_weight")
        .groupBy("term")
        .sum()
    )
    weights = dict(sorted(levels.collect()))

    solution = []
    if weights:
        equations = _NormalEquations(
            checkpointed(_outer_products(encoded, absorbed)), list(weights)
        )
        block_size = min(max(preconditioner_entries // len(weights), 1), len(weights))
        rhs, blocks = equations.right_side_and_blocks(block_size)
        precondition = _make_block_solver(blocks, np.array(list(weights.values())))
        solution = _conjugate_gradients(
            equations.times, precondition, rhs, sum_of_squares
        ).tolist()

    parsed_effects = [
        (*term.partition("="), effect) for term, effect in zip(weights, solution)
    ]
    effects = create_local_df(
        df.sparkSession,
        [
            (factor, level if sep else None, effect)
            for factor, sep, level, effect in parsed_effects
        ],
        EFFECTS_SCHEMA,
    )
    group_means = (
        with_fitted(observations, effects, other_factors)
        .groupBy(F.lit(absorbed).alias("factor"), F.col(absorbed).alias("level"))
        .agg(F.expr("sum(_weight * (_target - fitted)) / sum(_weight) AS effect"))
    )
    return effects.union(group_means)


def with_fitted(df: DataFrame, effects: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add ``fitted``, the sum of the row's effects, or null if any level has no effect."""
    df = df.withColumn("fitted", F.lit(0.0))
    for factor in factors:
        factor_effects = effects.filter(f"factor = '{factor}'").selectExpr(
            "level _level", "effect _effect"
        )
        df = df.join(
            factor_effects, F.expr(f"string({factor}) <=> _level"), "left"
        ).selectExpr("* EXCEPT (fitted, _level, _effect)", "fitted + _effect AS fitted")
    return df


def _outer_products(encoded: DataFrame, absorbed: str) -> DataFrame:
    """Build the within-group normal equations by subtracting those of the absorbed group means.

    At the indices in ``terms``, each output row adds ``shares * shares' / weight`` to the matrix
    and ``shares * total / weight`` to the right-hand side.
    """
    totals = F.expr("sum(_weight) AS weight"), F.expr("sum(_weight * _target) AS total")
    combinations = (
        encoded.groupBy("terms")
        .agg(*totals)
        .selectExpr(
            "terms", "array_repeat(weight, size(terms)) AS shares", "weight", "total"
        )
    )
    # Pre-aggregate so that each group collects a term only once, regardless of its row count.
    groups = (
        encoded.select("*", F.posexplode("terms").alias("position", "term"))
        .groupBy(absorbed, "position", "term")
        .agg(*totals)
        .groupBy(absorbed)
        .agg(
            F.expr("collect_list(struct(term, -weight AS share)) AS uses"),
            F.expr("-sum(weight) FILTER (WHERE position = 0) AS weight"),
            F.expr("-sum(total) FILTER (WHERE position = 0) AS total"),
        )
        .selectExpr("uses.term", "uses.share", "weight", "total")
    )
    return combinations.union(groups)


class _NormalEquations:
    """Normal equations stored as outer products, which are summed map-side before the shuffle."""

    def __init__(self, products: DataFrame, terms: list[str]):
        self._products = products
        self._terms = pa.array(terms)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``vector``."""

        def accumulate(sums, rows, columns, shares, weights, totals):
            projections = (
                np.bincount(rows, shares * vector[columns], len(weights)) / weights
            )
            np.add.at(sums[:, 0], columns, shares * projections[rows])

        return self._summed(accumulate, 1)[:, 0]

    def right_side_and_blocks(
        self, block_size: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the right-hand side and the matrix's diagonal blocks of ``block_size`` terms."""

        def accumulate(sums, rows, columns, shares, weights, totals):
            np.add.at(sums[:, block_size], columns, shares * (totals / weights)[rows])
            order = np.argsort(columns)
            blocks, starts = np.unique(columns[order] // block_size, return_index=True)
            for block, entries in zip(blocks, np.split(order, starts[1:])):
                block_rows, local_rows = np.unique(rows[entries], return_inverse=True)
                design = np.zeros((len(block_rows), block_size))
                design[local_rows, columns[entries] % block_size] = shares[entries]
                block_sums = sums[
                    block * block_size : (block + 1) * block_size, :block_size
                ]
                block_sums += (
                    design.T[: len(block_sums)] / weights[block_rows]
                ) @ design

        sums = self._summed(accumulate, block_size + 1)
        chunks = np.split(sums, range(block_size, len(sums), block_size))
        return sums[:, block_size], [chunk[:, : len(chunk)] for chunk in chunks]

    def _summed(self, accumulate: Callable[..., None], width: int) -> np.ndarray:
        """Compute ``width`` sums per term, calling ``accumulate`` on each sparse batch of products."""
        terms = self._terms

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(terms), width))
            for batch in batches:
                rows = pc.list_parent_indices(batch["terms"])
                columns = pc.index_in(batch["terms"].flatten(), terms)
                arrays = (
                    rows,
                    columns,
                    batch["shares"].flatten(),
                    batch["weight"],
                    batch["total"],
                )
                accumulate(sums, *(array.to_numpy() for array in arrays))
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"entry": nonzero_indices, "value": sums.flat[nonzero_indices]}
            )

        partial_sums = self._products.mapInArrow(
            sum_partition, "entry long, value double"
        )
        entries, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
        sums = np.zeros((len(terms), width))
        sums.flat[entries.to_numpy()] = values.to_numpy()
        return sums


def _make_block_solver(
    blocks: list[np.ndarray], weights: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a preconditioner that solves each possibly singular block independently.

    Scaling by weight lets a single eigenvalue cutoff work for all levels.
    """
    split_indices = np.cumsum([len(block) for block in blocks])[:-1]
    inverse_roots = []
    for block, scale in zip(blocks, np.split(1 / np.sqrt(weights), split_indices)):
        eigenvalues, eigenvectors = np.linalg.eigh(block * np.outer(scale, scale))
        above_cutoff = eigenvalues > _NEGLIGIBLE
        inverse_roots.append(
            scale[:, None]
            * eigenvectors[:, above_cutoff]
            / np.sqrt(eigenvalues[above_cutoff])
        )

    def solve(vector: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                r @ (part @ r)
                for r, part in zip(inverse_roots, np.split(vector, split_indices))
            ]
        )

    return solve


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    sum_of_squares: float,
) -> np.ndarray:
    """Solve the system by preconditioned conjugate gradients.

    In exact arithmetic, this would take at most one iteration per unknown.
    """
    solution, direction = np.zeros((2, len(rhs)))
    residual, prev_rho = rhs, np.inf
    for _ in range(10 * len(rhs) + 1):
        preconditioned_residual = precondition(residual)
        rho = residual @ preconditioned_residual
        if rho <= _TOLERANCE * sum_of_squares:
            return solution
        direction = preconditioned_residual + rho / prev_rho * direction
        prev_rho = rho
        matvec_product = matvec(direction)
        step = rho / (direction @ matvec_product)
        solution = solution + step * direction
        residual = residual - step * matvec_product
    raise RuntimeError("rounding keeps the effects from settling")
