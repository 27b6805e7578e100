"""Tests that jobs minimize shuffle and storage volume without changing results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mintcurve import runtime
from mintcurve.functions.keys import KEY_COLUMN, KEY_DAY_COLUMNS, pack_key, unpack_key
from mintcurve.jobs import build, loads, queries
from mintcurve.jobs.warehouse import Warehouse
from mintcurve.operators import layout
from mintcurve.operators.joins import join_days
from mintcurve.plans.facts import build_fact_rows
from mintcurve.plans.models import read_models
from mintcurve.plans.queries import price_snapshots
from mintcurve.runtime import create_local_df
from mintcurve.sources import storage
from tests.builders import (
    make_clean_market,
    days_after_release,
    make_df,
    make_price,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.watching import (
    with_read_counter,
    get_shuffle_inputs,
    get_operator_inputs,
    writes_to,
)


@pytest.fixture
def twice_dir(tmp_path) -> str:
    """Write a clean market dataset in which every price row appears twice."""
    prices = make_clean_market()["card_prices"] * 2
    return write_tables(
        tmp_path / "in", **make_clean_market(card_prices=prices, price_corrections=[])
    )


@pytest.fixture
def by_date_dir(tmp_path, monkeypatch) -> str:
    """Write a clean market with some duplicates; lower the row threshold to skip repartitioning."""
    monkeypatch.setattr(layout, "_LEAST_FILE_ROWS", 1)
    prices = [
        make_price(p, days_after_release(age), 2.0 + age)
        for age in (0, 1, 200, 350)
        for p in (101, 102, 103)
    ]
    return write_tables(
        tmp_path / "in", **make_clean_market(card_prices=prices + prices[::3])
    )


def test_initial_upsert_shuffles_once_and_compresses_with_zstd(
    spark, twice_dir, warehouse
):
    models = read_models(spark, twice_dir)
    with writes_to(warehouse.fact.path) as written_dfs:
        warehouse.fact.upsert(
            build_fact_rows(models.stage_prices, models.catalog), KEY_DAY_COLUMNS
        )
    (shuffle_input,) = get_shuffle_inputs(*written_dfs, "price_date")
    assert KEY_COLUMN not in shuffle_input
    assert_same_rows(
        warehouse.fact.read(), run_reference_query(twice_dir, "daily_price_fact")
    )
    files = Path(warehouse.fact.path).rglob("part-*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_pack_key_halves_digest_size_and_round_trips_any_key(spark):
    keys = ["0f" * 16, "0F" * 16, "0f" * 8, "x" * 32, "?", "", None]
    packed_df = pack_key(
        create_local_df(spark, enumerate(keys), f"n int, {KEY_COLUMN} string")
    )
    assert len(collect_sorted_rows(packed_df)[0][1]) == 16
    assert collect_sorted_rows(unpack_key(packed_df)) == list(enumerate(keys))


def test_join_days_matches_left_join(spark):
    left_rows = [
        (1, days_after_release(0)),
        (1, days_after_release(1)),
        (1, days_after_release(1)),
        (1, days_after_release(2)),
        (1, None),
        (None, days_after_release(1)),
    ]
    right_rows = [
        (1, days_after_release(1), 5),
        (1, days_after_release(3), 6),
        (1, None, 7),
        (None, days_after_release(1), 8),
        (2, days_after_release(1), 9),
    ]
    left_df = create_local_df(spark, left_rows, "key int, on_day date")
    right_df = create_local_df(spark, right_rows, "key int, on_day date, value int")
    expected_df = left_df.join(right_df, ["key", "on_day"], "left")
    assert collect_sorted_rows(
        join_days(left_df, right_df, "key", "on_day")
    ) == collect_sorted_rows(expected_df)


def test_skewed_duplicates_are_not_shuffled_to_one_partition(spark):
    skewed_df = spark.range(400_000).selectExpr("least(id, 2) AS key")
    assert not layout.is_skewed(spark.range(400_000), ["id"])
    assert (
        get_shuffle_inputs(layout.repartition_unskewed_keys(skewed_df, ["key"]), "key")
        == []
    )
    deduplicated_df = layout.deduplicate_by_range(skewed_df, ["key"])
    assert len(get_shuffle_inputs(deduplicated_df, "key")) == 2
    assert collect_sorted_rows(deduplicated_df) == [(0,), (1,), (2,)]


def test_full_refresh_scans_prices_twice(spark, twice_dir, tmp_path):
    models = read_models(spark, twice_dir)
    landed_df, rows_read = with_read_counter(models["card_prices"])
    fact = loads.fact_table(spark, str(tmp_path / "fact"))
    loads.load_fact(landed_df, models.catalog, fact, full_refresh=True)
    assert rows_read.value == 2 * models["card_prices"].count()
    assert_same_rows(fact.read(), run_reference_query(twice_dir, "daily_price_fact"))


def test_deduplicate_by_date_range_splits_large_dates_and_groups_small_ones(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "_MOST_RANGE_ROWS", 50_000)
    date_expr = "date_from_unix_date(int(least(id div 2000, 50))) AS on_day"
    partitioned_df = layout.deduplicate_by_date_range(
        spark.range(400_000).selectExpr(date_expr, "id"), ["on_day", "id"]
    )
    rows_per_file = (
        partitioned_df.groupBy("on_day", F.spark_partition_id().alias("task"))
        .count()
        .toPandas()
    )
    assert rows_per_file["count"].sum() == 400_000
    assert rows_per_file.groupby("task")["count"].sum().max() < 100_000
    assert len(rows_per_file) < 70


@pytest.mark.parametrize("row_count", [0, 30, 60_000])
def test_deduplicate_by_date_range_handles_null_keys_and_dates(spark, row_count):
    date_expr = "date_from_unix_date(int(nullif(id % 3, 0))) AS on_day"
    df = spark.range(row_count).selectExpr("nullif(id % 5, 0) AS key", date_expr)
    deduplicated_df = layout.deduplicate_by_date_range(df, ["on_day", "key"])
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(df.distinct())


@pytest.mark.parametrize("most_keys, parts", [(9, 1), (2, 2), (1, 2)])
def test_corrections_are_merged_in_bounded_batches_and_stored_without_keys(
    spark, twice_dir, tmp_path, monkeypatch, most_keys, parts
):
    monkeypatch.setattr(storage, "_BROADCAST_KEYS", most_keys)
    models = read_models(spark, twice_dir)
    fact = loads.fact_table(spark, str(tmp_path / "fact"), "origin string")
    loads.load_fact(models["card_prices"], models.catalog, fact)
    foil_price = make_price(101, days_after_release(1), 8.0, sub_type_name="Holofoil")
    corrections = [
        make_price(101, days_after_release(1), 7.0),
        foil_price,
        make_price(102, days_after_release(5), 9.0),
    ]
    with writes_to("/merges/") as written_dfs:
        loads.apply_corrections(
            make_df(spark, "price_corrections", corrections), models.catalog, fact
        )

    assert len(written_dfs) == parts
    unchanged_rows = [(market_price, "kept") for market_price in (2, 2, 3, 4, 4)]
    upserted_rows = [(7, "replaced"), (8, "inserted"), (9, "inserted")]
    assert (
        collect_sorted_rows(fact.read(), "market_price", "origin")
        == unchanged_rows + upserted_rows
    )
    assert fact.read().where(f"{KEY_COLUMN} = md5('101-Normal')").count() == 3
    assert set(collect_sorted_rows(spark.read.parquet(fact.path), KEY_COLUMN)) == {
        (None,)
    }


def test_upsert_preserves_surrogate_key_when_natural_key_is_missing(
    spark, twice_dir, tmp_path
):
    models = read_models(spark, twice_dir)
    natural_key_df = build_fact_rows(
        models.stage_prices.where("product_id = 101"), models.catalog
    )
    fact = loads.fact_table(spark, str(tmp_path / "fact"))
    for batch_df in (models.daily_price_fact, natural_key_df, models.daily_price_fact):
        fact.upsert(batch_df, KEY_DAY_COLUMNS)
        assert_same_rows(
            fact.read(), run_reference_query(twice_dir, "daily_price_fact")
        )


@pytest.mark.parametrize("least_rows, shuffle_count", [(6, 0), (7, 1)])
def test_staging_shuffles_only_to_avoid_small_files(
    spark, twice_dir, warehouse, monkeypatch, least_rows, shuffle_count
):
    monkeypatch.setattr(layout, "_LEAST_FILE_ROWS", least_rows)
    with writes_to("/stage_prices") as written_dfs:
        build.publish_relations(
            ["stage_prices"], read_models(spark, twice_dir).tables, warehouse
        )
    assert len(get_shuffle_inputs(*written_dfs, "price_date")) == shuffle_count
    assert_same_rows(
        warehouse["stage_prices"], run_reference_query(twice_dir, "stage_prices")
    )


def test_min_partition_count_is_set_only_for_large_inputs(
    spark, twice_dir, monkeypatch
):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    prices_df = read_models(session, twice_dir)["card_prices"]
    assert session.conf.get(config_key, None) is None
    monkeypatch.setattr(runtime, "_BYTES_PER_TASK", 1)
    assert read_models(session, twice_dir)["card_prices"].columns == prices_df.columns
    assert (
        int(session.conf.get(config_key))
        == Path(twice_dir, "card_prices.parquet").stat().st_size
    )


def test_date_clustered_prices_are_imported_without_shuffle(
    spark, twice_dir, monkeypatch
):
    monkeypatch.setattr(layout, "_LEAST_FILE_ROWS", 6)
    run = queries.DryRun(spark, twice_dir)
    with writes_to(run.landing.prices.path) as written_dfs:
        run.import_prices()
    assert get_shuffle_inputs(*written_dfs, "price_date") == []
    assert collect_sorted_rows(run.landing.prices.read()) == collect_sorted_rows(
        run.tables["card_prices"]
    )


@pytest.mark.parametrize("mart", ["daily_price_fact", "price_metrics"])
def test_build_shuffles_prices_once_per_mart(spark, twice_dir, warehouse, mart):
    with writes_to(f"/marts/{mart}") as written_dfs:
        build.publish_relations([mart], read_models(spark, twice_dir).tables, warehouse)
    assert (
        len(
            get_shuffle_inputs(*written_dfs, "price_date")
            + get_shuffle_inputs(*written_dfs, "week_start")
        )
        == 1
    )
    assert_same_rows(warehouse[mart], run_reference_query(twice_dir, mart))


def test_snapshots_do_not_shuffle_surrogate_key_with_large_catalog(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    snapshots_df = price_snapshots(session, awkward_dir)
    assert get_shuffle_inputs(snapshots_df, "price_date") and not get_shuffle_inputs(
        snapshots_df, KEY_COLUMN
    )
    assert_same_rows(snapshots_df, run_reference_query(awkward_dir, "price_snapshots"))


def test_large_dimension_is_joined_on_packed_keys(spark, twice_dir, warehouse, capsys):
    build.publish_relations(
        build.MARTS, read_models(spark, twice_dir).tables, warehouse
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    observations_df = Warehouse(
        session, warehouse.root, f"{warehouse.name}_large"
    ).observations
    observations_df.explain()
    assert "unhex" in capsys.readouterr().out
    assert_same_rows(observations_df, warehouse.observations)


def test_repair_reloads_stale_partitions_in_one_shuffle(spark, twice_dir, tmp_path):
    models = read_models(spark, twice_dir)
    fact = loads.fact_table(spark, str(tmp_path / "fact"))
    loads.load_fact(
        models["card_prices"].where("market_price != 3"), models.catalog, fact
    )
    with writes_to(fact.path) as written_dfs:
        report_df = loads.repair_fact(models["card_prices"], models.catalog, fact)
    assert len(get_shuffle_inputs(*written_dfs, "price_date")) == 1
    assert collect_sorted_rows(
        report_df.where("was_reloaded"), "price_date", "rows_after"
    ) == [(days_after_release(1), 2)]


@pytest.mark.parametrize("words", [1, 2**20])
def test_minimal_shuffle_deduplicates_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(layout, "_BITMAP_WORDS", words)
    df = spark.range(1100).selectExpr(
        "id % 2 AS a", "nullif(id % 1000, 7) AS b", "id % 10 AS c"
    )
    assert collect_sorted_rows(
        layout.deduplicate_with_minimal_shuffle(df, ["a", "b"])
    ) == collect_sorted_rows(df.distinct())


def test_unique_rows_stay_in_original_partitions(spark):
    df = spark.range(0, 400, numPartitions=4).selectExpr("greatest(id, 9) AS key")
    key_partitions = collect_sorted_rows(
        layout.deduplicate_with_minimal_shuffle(df, ["key"]),
        "key",
        "spark_partition_id()",
    )
    assert [
        key for key, partition_id in key_partitions if partition_id != key // 100
    ] == [9]


def test_repair_shuffles_only_duplicate_price_rows(spark, by_date_dir, tmp_path):
    models = read_models(spark, by_date_dir)
    fact = loads.fact_table(spark, str(tmp_path / "fact"))
    loads.load_fact(
        models["card_prices"].where("market_price != 3"), models.catalog, fact
    )
    with writes_to("/") as written_dfs:
        report_df = loads.repair_fact(models["card_prices"], models.catalog, fact)
    comparison_df, reloaded_df = (
        df for df in written_dfs if "price_date" in df.columns
    )
    assert get_operator_inputs(
        comparison_df, "Filter", "_marks"
    ) and get_operator_inputs(reloaded_df, "Filter", "_marks")
    assert collect_sorted_rows(
        report_df.where("was_reloaded"), "price_date", "rows_after"
    ) == [(days_after_release(1), 2)]
    assert_same_rows(fact.read(), run_reference_query(by_date_dir, "daily_price_fact"))


def test_repair_selects_stale_dates_once_and_rereads_only_their_partitions(
    spark, by_date_dir, tmp_path
):
    models = read_models(spark, by_date_dir)
    fact = loads.fact_table(spark, str(tmp_path / "fact"))
    fact.replace(models.daily_price_fact.where("market_price != 3"))
    landed_df, rows_read = with_read_counter(models["card_prices"])
    report_df = loads.repair_fact(landed_df, models.catalog, fact)
    # Three scans for the comparison, plus one to select the rows for the stale date.
    assert rows_read.value == 4 * models["card_prices"].count()
    assert {Path(f).parent.name for f in report_df.inputFiles() if fact.path in f} == {
        f"price_date={days_after_release(1)}"
    }
    assert collect_sorted_rows(report_df) == [
        (days_after_release(0), 2, 2, 4, False),
        (days_after_release(1), 0, 2, 6, True),
        (days_after_release(200), 2, 2, 404, False),
        (days_after_release(350), 2, 2, 704, False),
    ]


def test_repair_report_matches_stored_data_with_nulls_and_interrupted_merge(
    spark, twice_dir, tmp_path, monkeypatch
):
    catalog = queries.DryRun(spark, twice_dir).catalog
    unchanged_prices = [
        make_price(101, days_after_release(0), None),
        make_price(None, days_after_release(0), 9.0),
        make_price(101, days_after_release(1), 1.0),
    ] * 2
    fact = loads.fact_table(spark, str(tmp_path / "fact"))
    loads.load_fact(
        make_df(
            spark,
            "card_prices",
            [*unchanged_prices, make_price(101, days_after_release(2), 5.0)],
        ),
        catalog,
        fact,
    )
    with monkeypatch.context() as patch:
        patch.setattr(fact, "_finish_merge", lambda: None)
        corrections_df = make_df(
            spark, "price_corrections", [make_price(102, days_after_release(1), 2.0)]
        )
        loads.apply_corrections(corrections_df, catalog, fact)

    landed_df = make_df(
        spark,
        "card_prices",
        [*unchanged_prices, make_price(101, days_after_release(2), None)],
    )
    assert collect_sorted_rows(loads.repair_fact(landed_df, catalog, fact)) == [
        (days_after_release(0), 1, 1, None, False),
        (days_after_release(1), 1, 2, 3, False),
        (days_after_release(2), 1, 1, None, True),
    ]
    assert (
        collect_sorted_rows(loads.repair_fact(landed_df.limit(0), catalog, fact)) == []
    )
