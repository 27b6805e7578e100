"""Builders for small test inputs. Rows are dicts, and omitted columns default to null."""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mintcurve.sources.schemas import SCHEMAS
from mintcurve.sources.tables import LazyTables

RELEASE_DATE = date(2024, 3, 1)


def days_after_release(age: int) -> date:
    """Return the date ``age`` days after the default set's release."""
    return RELEASE_DATE + timedelta(days=age)


def make_price(
    product: int | None, day: date, price: float | None, **overrides
) -> dict:
    row = {
        "product_id": product,
        "group_id": 1,
        "sub_type_name": "Normal",
        "price_date": day,
    }
    return {
        **row,
        "market_price": price,
        "landed_at": datetime.combine(day, time(21)),
        **overrides,
    }


def make_attribute(product: int, name: str | None, value: str | None) -> dict:
    return {"product_id": product, "attribute_name": name, "attribute_value": value}


def make_document(path: str, items: list | None = None, **envelope) -> dict:
    return {"doc_path": path, "body": json.dumps({"results": items, **envelope})}


def make_price_item(
    product: int | None, price: float | None, printing_type: str | None = "Normal"
) -> dict:
    return {"productId": product, "subTypeName": printing_type, "marketPrice": price}


def make_clean_market(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build a market that passes every check: one set with cards 101 and 102 and sealed box 103."""
    return {
        "card_sets": [
            {
                "group_id": 1,
                "group_name": "First",
                "published_on": f"{RELEASE_DATE}T00:00",
            }
        ],
        "card_products": [
            {"product_id": product, "group_id": 1} for product in (101, 102, 103)
        ],
        "product_attributes": [
            make_attribute(101, "Rarity", "Plain"),
            make_attribute(102, "Rarity", "Shiny"),
        ],
        "rarity_tiers": [
            {"rarity": "Plain", "rarity_tier": "base", "is_analysis_eligible": True},
            {"rarity": "Shiny", "rarity_tier": "ultra", "is_analysis_eligible": True},
        ],
        "release_overrides": [],
        "card_prices": [
            make_price(p, days_after_release(age), 2.0 + age)
            for p in (101, 102, 103)
            for age in range(3)
        ],
        **overrides,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "text[]")
    )
    columns = columns.translate(str.maketrans("<>:", "() "))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE shape ({columns})")
        return pa.Table.from_pylist(rows, conn.table("shape").to_arrow_table().schema)


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_tables(spark: SparkSession, market: dict[str, list[dict]]) -> LazyTables:
    return LazyTables(lambda name: make_df(spark, name, market[name]))


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write a data directory with one Parquet file per table."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def write_files(directory: Path, files: list[dict]) -> str:
    """Write feed documents or lookup files to disk."""
    for row in files:
        name, body = row.values()
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(body.encode())
    return str(directory)


def list_parquet_files(directory: str) -> set[str]:
    """List Parquet part files recursively. Spark's unique file names make rewrites detectable."""
    return {
        str(file.relative_to(directory))
        for file in Path(directory).rglob("part-*.parquet")
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
