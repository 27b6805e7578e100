"""Tests that every data quality check passes on clean data and detects the defect it targets."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mintcurve.functions.keys import KEY_COLUMN
from mintcurve.operators.assertions import check_freshness
from mintcurve.plans.models import Models
from mintcurve.plans.relations import RELATIONS
from mintcurve.quality.queries import model_check_report
from mintcurve.quality.report import build_quality_report, precompute_coverage_checks
from mintcurve.quality.rules import DAILY_BOUNDS
from mintcurve.quality.suites import ALL_CHECKS, MODEL_CHECKS, SOURCE_CHECKS
from mintcurve.runtime import create_local_df
from tests.builders import (
    make_tables,
    make_clean_market,
    days_after_release,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def clean(spark):
    models = Models(make_tables(spark, make_clean_market()))
    names = {check.relation for check in ALL_CHECKS}
    return {name: spark.createDataFrame(models[name].toArrow()) for name in names}


def inject_defect(df, check):
    """Return ``df`` with a defect that ``check`` should detect."""
    if check.kind in ("unique", "grain"):
        return df.union(df.limit(1))
    if check.kind == "date_gaps":
        return df.filter(F.col("price_date") != days_after_release(1))
    if check.kind == "relationship":
        return df.withColumns(
            {KEY_COLUMN: F.lit("?"), "product_id": F.lit(0), "group_id": F.lit(0)}
        )
    if check.kind == "bounds":
        return df.withColumns(
            {check.target: F.lit(2000.0001), "prev_week_price": F.lit(1)}
        )
    invalid_value = F.lit("Glitter" if check.kind == "accepted_values" else None)
    return df.withColumn(check.target, invalid_value)


def test_clean_data_passes_all_checks(clean):
    assert (len(SOURCE_CHECKS), len(MODEL_CHECKS)) == (19, 25)
    assert (
        collect_sorted_rows(
            build_quality_report(clean, ALL_CHECKS), "failures", "status"
        )
        == [(0, "pass")] * 44
    )


@pytest.mark.parametrize(
    "check", ALL_CHECKS, ids=lambda c: f"{c.relation}-{c.kind}-{c.target}"
)
def test_each_check_detects_injected_defect(clean, check):
    relations = {**clean, check.relation: inject_defect(clean[check.relation], check)}
    (result,) = build_quality_report(relations, [check]).collect()
    assert result.failures > 0
    assert result.status == check.severity


@pytest.mark.parametrize("kept", ["true", "false"], ids=["damaged", "empty"])
def test_precomputed_checks_report_same_failure_counts(spark, clean, kept):
    def make_invalid_df(name: str):
        """Return the relation with a date gap, duplicates, orphans, outliers, and null keys and dates."""
        rows = [
            row
            for row in clean[name].toArrow().to_pylist()
            if row["price_date"] != days_after_release(1)
        ]
        outlier = {"pct_change_1d": 5000.0, "prev_day_price": rows[0]["market_price"]}
        overrides = [
            {},
            {KEY_COLUMN: None},
            {"price_date": None},
            {KEY_COLUMN: "?", "product_id": 0},
            outlier,
        ]
        rows += [rows[0] | override for override in overrides] * 2
        return create_local_df(
            spark, [row.values() for row in rows], RELATIONS[name].schema
        )

    names = "price_snapshots", "daily_price_fact", "price_metrics"
    price_relations = {name: make_invalid_df(name).filter(kept) for name in names}
    checks = [check for check in MODEL_CHECKS if check.relation in price_relations]
    expected = collect_sorted_rows(
        build_quality_report(clean | price_relations, checks)
    )
    assert (
        collect_sorted_rows(
            build_quality_report(
                clean | price_relations,
                precompute_coverage_checks(checks, price_relations),
            )
        )
        == expected
    )
    assert len({row[1] for row in expected if row[3]}) == (5 if kept == "true" else 0)


def test_bounds_and_price_floor_are_inclusive(spark):
    price_changes = [
        (1, -99.0),
        (1, 1000.0),
        (1, -99.0001),
        (1, 1000.0001),
        (0.99, 5000.0),
        (1, None),
    ]
    df = create_local_df(
        spark, price_changes, "prev_day_price double, pct_change_1d double"
    )
    failures = df.filter(DAILY_BOUNDS.exceeded_materially())
    assert collect_sorted_rows(failures) == [(1, -99.0001), (1, 1000.0001)]


@pytest.mark.parametrize(
    "hours, status",
    [
        (-5, "pass"),
        (48, "pass"),
        (48.5, "warn"),
        (120, "warn"),
        (121, "error"),
        (2000, "error"),
    ],
)
def test_freshness(spark, hours, status):
    df = create_local_df(
        spark, [(days_after_release(-9),), (days_after_release(0),)], "price_date date"
    )
    now = datetime(2024, 3, 1) + timedelta(hours=hours)
    assert collect_sorted_rows(check_freshness(df, "price_date", now)) == [
        (days_after_release(0), int(hours), status)
    ]
