"""Storage-independent DataFrame operations for incremental loads."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.operators.ranking import top_per_group


def distinct_dates(df: DataFrame, column: str = "price_date") -> list[date]:
    """Return the sorted distinct dates. At one row per calendar day, they are safe to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def batch_dates(row_counts: Mapping[date, int], max_rows: int) -> Iterator[list[date]]:
    """Yield sorted dates in batches of at most ``max_rows`` rows. A larger date is its own batch."""
    batch, batch_rows = [], 0
    for day, count in sorted(row_counts.items()):
        if batch and batch_rows + count > max_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(day)
        batch_rows += count
    if batch:
        yield batch


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``."""
    return top_per_group(
        df, keys, [F.desc(column) for column in version_columns], 1
    ).drop("place")


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    in_place_by: str | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` and tag each row with its ``origin``.

    ``origin`` is ``kept``, ``replaced`` or ``inserted``. The batch must be unique on ``keys``. If
    the caller does not use ``origin``, the join that distinguishes the last two is optimized away.

    For a small batch, set ``in_place_by`` to the target's partitioning column. The batch keys are
    then broadcast, kept rows are not shuffled, and the batch is rebalanced by the same column.
    """
    keys = list(keys)
    changed = F.broadcast(batch.select(*keys)) if in_place_by else batch
    kept = target.join(changed, keys, "left_anti").selectExpr(
        *batch.columns, "'kept' AS origin"
    )
    replaced = target.join(changed, keys, "left_semi").groupBy(*keys).count()
    incoming = batch.join(replaced, keys, "left").selectExpr(
        *batch.columns, "if(count IS NULL, 'inserted', 'replaced') AS origin"
    )
    return kept.union(
        incoming.hint("rebalance", in_place_by) if in_place_by else incoming
    )


def compare_days(
    stored: DataFrame,
    expected: DataFrame,
    column: str = "price_date",
    **stored_aggs: Column,
) -> DataFrame:
    """Return ``stored_rows`` and a ``differs`` flag for each date in ``expected``.

    Each side is aggregated map-side to a row count and an order-independent checksum per date, so
    no input rows are shuffled. The count detects missing rows; the checksum also detects changed
    rows. ``stored_aggs`` adds named aggregates of each stored date, computed in the same pass.
    """
    # xxhash64 skips nulls, so hash null flags too to detect a value moving into a null column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in stored.columns)
    checksum = f"bit_xor(xxhash64({hash_inputs}))"

    def compute_checksums(df: DataFrame, side: str, **extra_aggs: Column) -> DataFrame:
        return df.groupBy(column).agg(
            F.expr(f"count(*) AS {side}_rows"),
            F.expr(f"{checksum} AS {side}_sum"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )

    return (
        compute_checksums(expected, "expected")
        .join(compute_checksums(stored, "stored", **stored_aggs), column, "left")
        .selectExpr(
            column,
            "coalesce(stored_rows, 0) AS stored_rows",
            "NOT (stored_rows <=> expected_rows AND stored_sum <=> expected_sum) AS differs",
            *stored_aggs,
        )
    )
