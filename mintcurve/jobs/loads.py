"""Incremental loads, upserts and repairs for the fact table."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.functions.dates import is_in_dates
from mintcurve.functions.keys import KEY_DAY_COLUMNS
from mintcurve.functions.money import total_price
from mintcurve.operators.incremental import compare_days, distinct_dates
from mintcurve.operators.joins import is_broadcastable, project_lookup
from mintcurve.plans.facts import CATALOG_COLUMNS, daily_price_fact, build_fact_rows
from mintcurve.plans.relations import RELATIONS, select_published_columns
from mintcurve.plans.staging import stage_prices, get_latest_corrections
from mintcurve.runtime import cached_on_disk, checkpointed
from mintcurve.sources.storage import CompactPrintingDayTable, DatePartitionedTable

log = logging.getLogger(__name__)

# A write scans its input up to four times, so caching pays off for up to this fraction of dates.
_FEW_DAYS = 1 / 4


def fact_table(
    spark: SparkSession, path: str, *audit_columns: str
) -> DatePartitionedTable:
    """Return the fact table at ``path``. Audit columns are populated only if declared.

    ``load_run int`` is the run that inserted the row. ``origin string`` is the action taken on the
    row by the last merge into its date partition; it defaults to ``kept`` for untouched rows.
    """
    schema = ", ".join([RELATIONS["daily_price_fact"].schema, *audit_columns])
    return CompactPrintingDayTable(spark, path, schema)


def _build_audited_fact_rows(
    raw_prices: DataFrame, catalog: DataFrame, run_id: int | None = None
) -> DataFrame:
    audit_columns = {"load_run": F.lit(run_id).cast("int"), "origin": F.lit("kept")}
    return build_fact_rows(stage_prices(raw_prices), catalog).withColumns(audit_columns)


def load_fact(
    raw_prices: DataFrame,
    catalog: DataFrame,
    fact: DatePartitionedTable,
    run_id: int | None = None,
    full_refresh: bool = False,
) -> None:
    """Append dates after the high-water mark, or reload everything with ``full_refresh``.

    Staging runs in the same plan, so a stale staging table cannot cause missing prices.
    Late-arriving rows at or before the high-water mark are skipped until :func:`repair_fact` runs.
    """
    catalog = project_lookup(catalog, CATALOG_COLUMNS)
    fact_df = _build_audited_fact_rows(raw_prices, catalog, run_id)
    if full_refresh:
        fact.replace(fact_df)
    else:
        fact.append_after_mark(fact_df, as_read=is_broadcastable(catalog))


def apply_corrections(
    corrections: DataFrame, catalog: DataFrame, fact: DatePartitionedTable
) -> None:
    """Upsert price corrections into the fact table. The latest version replaces the entire row.

    The high-water mark is not advanced, so dates between it and a later correction still load.
    """
    fact.hold_mark(fact.high_water_mark())
    batch = _build_audited_fact_rows(
        get_latest_corrections(corrections), project_lookup(catalog, CATALOG_COLUMNS)
    )
    fact.upsert(batch.drop("origin"), KEY_DAY_COLUMNS)


def repair_fact(
    raw_prices: DataFrame, catalog: DataFrame, fact: DatePartitionedTable
) -> DataFrame:
    """Reload only the date partitions where the fact table differs from a full build.

    Returns each date's row count before and after, its total market price, and whether it was
    reloaded. Unchanged dates reuse the comparison's statistics, so only rewritten ones are reread.
    """
    catalog = project_lookup(catalog, CATALOG_COLUMNS)
    expected = daily_price_fact(stage_prices(raw_prices), catalog, in_place=True)
    stored = select_published_columns("daily_price_fact", fact.read())
    total = total_price("market_price")
    comparison = checkpointed(compare_days(stored, expected, stored_total=total))
    stale_dates = distinct_dates(comparison.filter("differs"))
    rewritten_dates = [*stale_dates, *fact.pending_dates()]

    # Files may span many dates, so filtering for a few scattered dates can require a full scan.
    prices_to_reload = raw_prices.filter(is_in_dates("price_date", stale_dates))
    cache_context = (
        cached_on_disk
        if 0 < len(stale_dates) <= _FEW_DAYS * comparison.count()
        else nullcontext
    )
    with cache_context(prices_to_reload) as prices:
        fact.complete_with(
            _build_audited_fact_rows(prices, catalog), as_read=is_broadcastable(catalog)
        )
    log.info("reloaded %d days", len(stale_dates))

    rewritten_by_date = fact.read_dates(rewritten_dates).groupBy("price_date")
    return (
        rewritten_by_date.agg(F.expr("count(*) AS new_rows"), total.alias("new_total"))
        .join(comparison, "price_date", "right")
        .selectExpr(
            "price_date",
            "stored_rows AS rows_before",
            "coalesce(new_rows, stored_rows) AS rows_after",
            "if(new_rows IS NULL, stored_total, new_total) AS market_price_total",
            "differs AS was_reloaded",
        )
    )
