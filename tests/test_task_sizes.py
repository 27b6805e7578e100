"""Tests that task count, rather than task size, scales with the volume of price data."""

import math
import re
from pathlib import Path

import pytest

from mintcurve import runtime
from mintcurve.functions.keys import PRINTING_DAY_COLUMNS
from mintcurve.named import named_queries
from mintcurve.plans.models import read_models
from tests.comparison import assert_same_rows, run_reference_query
from tests.watching import get_operator_inputs

QUERIES = [
    "model_check_report",
    "relisting_noise_detector",
    "price_metrics",
]


@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_partition_count_scales_with_input_size(
    spark, awkward_dir, monkeypatch, capsys, name
):
    input_bytes = Path(awkward_dir, "card_prices.parquet").stat().st_size
    bytes_per_task = input_bytes // (spark.sparkContext.defaultParallelism + 20)
    monkeypatch.setattr(runtime, "_BYTES_PER_TASK", bytes_per_task)
    named_queries()[name](spark.newSession(), awkward_dir).explain("formatted")
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert set(map(int, partition_counts)) == {math.ceil(input_bytes / bytes_per_task)}


def test_relisting_noise_detector_excludes_derived_columns_from_sort(
    spark, awkward_dir
):
    jumps_df = named_queries()["relisting_noise_detector"](spark, awkward_dir)
    (sort_input,) = get_operator_inputs(jumps_df, "Sort", "price_date")
    assert set(re.findall(r"(\w+)#", sort_input)) == {
        *PRINTING_DAY_COLUMNS,
        "market_cents",
    }


def test_price_metrics_sorts_each_price_once(spark, awkward_dir):
    metrics_df = named_queries()["price_metrics"](spark, awkward_dir)
    (sort_input,) = get_operator_inputs(metrics_df, "Sort", "price_date")
    assert "market_cents#" in sort_input and "market_price#" not in sort_input
    assert_same_rows(metrics_df, run_reference_query(awkward_dir, "price_metrics"))


def test_series_partitions_are_not_coalesced_when_weekly_data_compresses_well(
    spark, awkward_dir, monkeypatch
):
    input_bytes = Path(awkward_dir, "card_prices.parquet").stat().st_size
    bytes_per_task = input_bytes // (spark.sparkContext.defaultParallelism + 20)
    monkeypatch.setattr(runtime, "_BYTES_PER_TASK", bytes_per_task)
    session = spark.newSession()
    movements_df = read_models(session, awkward_dir).movements
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    assert movements_df.select("pct_change_1d").rdd.getNumPartitions() == math.ceil(
        input_bytes / bytes_per_task
    )


def test_estimate_partition_count_returns_none_for_unknown_size(spark):
    assert (
        runtime.estimate_partition_count(
            spark.sparkContext.parallelize([(1,)]).toDF("id int")
        )
        is None
    )
