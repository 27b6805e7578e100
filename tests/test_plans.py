"""Tests for the physical plan properties needed at scale: pruning, shuffles, codegen and joins."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from mintcurve.operators.joins import is_broadcastable
from mintcurve.plans import queries as plans
from mintcurve.plans.models import Models, read_models
from mintcurve.sources.feed import Feed, read_prices
from mintcurve.sources.tables import read_table
from tests.builders import (
    make_tables,
    make_clean_market,
    days_after_release,
    make_price,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark):
    """Lower the broadcast and AQE thresholds so a few thousand rows are planned like a large table."""
    settings = {
        BROADCAST_THRESHOLD_KEY: "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_price_scan_columns(plan: str) -> list[str]:
    """Return the columns read by each ``card_prices`` scan in the plan."""
    return re.findall(
        r"card_prices\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.price_metrics,
    ],
)
def test_prices_are_scanned_once_with_column_pruning(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert get_price_scan_columns(plan) == [
        "product_id:bigint,sub_type_name:string,market_price:double,price_date:date"
    ]
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("query", [plans.price_metrics])
def test_series_window_functions_share_one_shuffle(spark, sample_dir, plan_of, query):
    partitioning_pattern = r"hashpartitioning\(product_id#\w+, printing_type#\w+, \d+\)"
    assert len(re.findall(partitioning_pattern, plan_of(query(spark, sample_dir)))) == 1


def test_surrogate_key_is_not_shuffled(spark, sample_dir, plan_of):
    for query in (plans.daily_price_fact, plans.price_metrics):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput .*", plan_of(query(spark, sample_dir))
        )
        assert shuffle_inputs and not any(
            "card_printing_key" in columns for columns in shuffle_inputs
        )


@pytest.mark.parametrize("query", [plans.daily_price_fact, plans.price_metrics])
def test_codegen_methods_stay_under_jit_size_limit(spark, awkward_dir, capsys, query):
    result_df = query(spark, awkward_dir)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_high_water_mark_filter_prunes_landing_partitions(spark, landing, plan_of):
    tables = make_tables(spark, make_clean_market())
    landing.prices.replace(tables["card_prices"])
    fact = Models(tables.replacing(card_prices=landing.prices.read())).daily_price_fact
    plan = plan_of(fact.where(F.col("price_date") > days_after_release(1)))
    assert re.search(
        rf"PartitionFilters: .*price_date#\d+ > {days_after_release(1)}", plan
    )


def test_feed_pushes_down_path_filter_and_parses_documents_once(
    spark, sample_dir, plan_of
):
    feed = Feed(read_table(spark, sample_dir, "feed_documents"))
    plan = plan_of(read_prices(feed.archive_price_pages([days_after_release(0)])))
    assert f"GreaterThanOrEqual(doc_path,archive/{days_after_release(0)}/)" in plan
    assert plan.count('concat({"wrapper_') == 1


def test_catalog_is_broadcastable_only_below_threshold(
    spark, sample_dir, nothing_is_small
):
    catalog = read_models(spark, sample_dir).catalog
    assert not is_broadcastable(catalog)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "1m")
    assert is_broadcastable(catalog)


@pytest.mark.parametrize("query", [plans.price_metrics])
def test_query_matches_reference_without_broadcast(
    spark, awkward_dir, plan_of, nothing_is_small, query
):
    result_df = query(spark, awkward_dir)
    assert "Broadcast" not in plan_of(result_df)
    assert_same_rows(result_df, run_reference_query(awkward_dir, query.__name__))


@pytest.mark.parametrize(
    "query",
    [
        plans.daily_price_fact,
        plans.price_metrics,
    ],
)
def test_skewed_product_key_triggers_skew_join(
    spark, tmp_path, plan_of, nothing_is_small, query
):
    skewed_prices = [
        make_price(101, days_after_release(n % 9), n / 7, sub_type_name=f"Finish {n}")
        for n in range(5000)
    ]
    input_dir = write_tables(
        tmp_path,
        **make_clean_market(
            card_prices=skewed_prices + make_clean_market()["card_prices"]
        ),
    )
    result_df = query(spark, input_dir)
    assert_same_rows(result_df, run_reference_query(input_dir, query.__name__))
    assert "SortMergeJoin(skew=true)" in plan_of(result_df)
