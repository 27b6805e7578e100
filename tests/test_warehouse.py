"""Tests for warehouse builds and refreshes."""

import json
from datetime import date, datetime, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from mintcurve.jobs import build, loads, queries
from mintcurve.plans.models import Models
from tests.builders import (
    make_tables,
    make_clean_market,
    list_parquet_files,
    days_after_release,
    make_df,
    make_price,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query


def make_data_dir_variant(
    data_dir: str, output_dir: Path, **overrides: list[dict]
) -> str:
    """Copy the market tables in ``data_dir`` to ``output_dir``, applying table ``overrides``."""
    source_tables = {
        file.stem: pq.read_table(file).to_pylist()
        for file in Path(data_dir).glob("*.parquet")
    }
    return write_tables(
        output_dir,
        **{name: source_tables[name] for name in make_clean_market()} | overrides,
    )


def test_publish_does_not_drop_table_it_does_not_own(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.name}_staging")
    spark.range(3).write.saveAsTable(warehouse.sql_name("stage_sets"))
    with pytest.raises(ValueError, match="does not belong"):
        build.publish_relations(
            ["stage_sets"], make_tables(spark, make_clean_market()), warehouse
        )
    assert spark.table(warehouse.sql_name("stage_sets")).count() == 3


def test_errors_block_downstream_relations_but_warnings_do_not(spark, warehouse):
    prices_with_spike = [
        *make_clean_market()["card_prices"],
        make_price(101, days_after_release(3), 900.0),
    ]
    results = build.build_gated(
        make_tables(spark, make_clean_market(card_prices=prices_with_spike)), warehouse
    )
    assert [r for r in results if r.status != "passed"] == [
        build.RelationResult("price_metrics", "warned", row_count=7, failed_checks=1)
    ]
    assert (len(results), build.failed_relations(results)) == (12, [])
    mart_files = list_parquet_files(f"{warehouse.root}/marts")

    def collect_downstream_rows() -> list[list[tuple]]:
        table_names = map(warehouse.sql_name, ["price_snapshots", *build.MARTS])
        return [
            collect_sorted_rows(spark.sql(f"SELECT * FROM {name}"))
            for name in table_names
        ]

    rows_before = collect_downstream_rows()

    unknown_subtype_prices = [
        make_price(101, days_after_release(0), 1.0, sub_type_name="Glitter")
    ]
    results = build.build_gated(
        make_tables(spark, make_clean_market(card_prices=unknown_subtype_prices)),
        warehouse,
    )
    assert build.failed_relations(results) == ["card_printings"]
    assert [r.relation for r in results if r.status == "skipped"] == [
        "price_snapshots",
        "printing_dimension",
        "daily_price_fact",
        "price_metrics",
    ]
    assert list_parquet_files(f"{warehouse.root}/marts") == mart_files
    assert collect_downstream_rows() == rows_before
    assert collect_sorted_rows(warehouse["card_printings"], "printing_type") == [
        ("Glitter",)
    ]
    assert (warehouse["stage_prices"].count(), warehouse["price_metrics"].count()) == (
        1,
        7,
    )


def test_products_are_still_checked_when_sets_are_skipped(spark, warehouse):
    market = make_clean_market(card_sets=make_clean_market()["card_sets"] * 2)
    statuses = {
        r.relation: r.status
        for r in build.build_gated(make_tables(spark, market), warehouse)
    }
    assert (statuses["stage_sets"], statuses["stage_products"]) == ("skipped", "passed")


def test_gated_build_reports_failures_and_skips_for_dirty_sources(spark, awkward_dir):
    results_df = queries.gated_warehouse_build(spark, awkward_dir)
    checked_df = results_df.filter("status != 'skipped'")
    assert collect_sorted_rows(checked_df, "relation", "status", "failed_checks") == [
        ("card_prices", "failed", 2),
        ("card_products", "failed", 1),
        ("card_sets", "passed", 0),
        ("product_attributes", "passed", 0),
        ("stage_sets", "failed", 2),
    ]
    skipped_df = results_df.filter("status = 'skipped'")
    assert (
        collect_sorted_rows(skipped_df, "row_count", "failed_checks")
        == [(None, None)] * 7
    )


def test_repair_and_full_refresh_both_load_late_arriving_rows(spark, tmp_path):
    catalog = Models(make_tables(spark, make_clean_market())).catalog
    on_time_prices = [
        make_price(101, days_after_release(age), 1.0) for age in (0, 1, 3)
    ]
    late_prices = [
        make_price(102, days_after_release(1), 5.0),
        make_price(101, days_after_release(2), None),
    ]
    landed_df = make_df(spark, "card_prices", on_time_prices + late_prices)
    repaired_fact, refreshed_fact = (
        loads.fact_table(spark, str(tmp_path / name)) for name in "ab"
    )
    for fact in (repaired_fact, refreshed_fact):
        loads.load_fact(make_df(spark, "card_prices", on_time_prices), catalog, fact)
        loads.load_fact(landed_df, catalog, fact)
        assert fact.read().count() == 3

    files_before = list_parquet_files(repaired_fact.path)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            loads.repair_fact(landed_df, catalog, repaired_fact)
        )
    ] == [
        (1, 1, 1, False),
        (1, 2, 6, True),
        (0, 1, None, True),
        (1, 1, 1, False),
    ]
    assert len(files_before & list_parquet_files(repaired_fact.path)) == 2
    assert (
        loads.repair_fact(landed_df, catalog, repaired_fact)
        .filter("was_reloaded")
        .isEmpty()
    )

    loads.load_fact(landed_df, catalog, refreshed_fact, full_refresh=True)
    assert_same_rows(refreshed_fact.read(), repaired_fact.read())


def get_expected_landed_prices(data_dir: str) -> list[dict]:
    sources = [
        run_reference_query(data_dir, f"ingest_{kind}_prices")
        for kind in ("archive", "live")
    ]
    rows = [row for source in sources for row in source.to_pylist()]
    return [
        {**row, "landed_at": datetime.combine(row["price_date"], time())}
        for row in rows
    ]
