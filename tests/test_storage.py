"""Tests for partition-scoped table reads and writes, and recovery from interrupted writes."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from mintcurve.runtime import create_local_df
from mintcurve.sources.files import Location
from mintcurve.sources.storage import DatePartitionedTable, Table, IncompleteWriteError
from tests.builders import (
    list_parquet_files,
    days_after_release,
    make_df,
    collect_sorted_rows,
)

SCHEMA = "price_date date, key int, value string"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def table(spark, tmp_path) -> DatePartitionedTable:
    return DatePartitionedTable(spark, str(tmp_path / "a, table"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(
        spark, [(days_after_release(age), *rest) for age, *rest in records], SCHEMA
    )


def crash_on_next_write(monkeypatch, table: DatePartitionedTable, partial_df) -> None:
    """Patch the next write to the table's path to write ``partial_df`` instead and then crash."""
    original_write = DataFrameWriter.parquet

    def crashing_write(writer, path, **options):
        if path != table.path:
            return original_write(writer, path, **options)
        monkeypatch.undo()
        partial_writer = partial_df.write.option("partitionOverwriteMode", "dynamic")
        partial_writer.parquet(path, mode="overwrite", partitionBy="price_date")
        raise SimulatedCrash

    monkeypatch.setattr(DataFrameWriter, "parquet", crashing_write)


def test_unwritten_table_is_empty(table):
    assert (table.read().collect(), table.dates(), table.high_water_mark()) == (
        [],
        [],
        None,
    )
    assert table.read().columns == ["price_date", "key", "value"]


def test_read_range_resolves_columns_by_name_and_prunes_partitions(table, rows):
    rows((1, 1, "x")).select("key").write.parquet(
        f"{table.path}/price_date={days_after_release(1)}"
    )
    evolved_df = rows((3, 2, "y")).select("value", F.lit(0).alias("extra"), "key")
    evolved_df.write.parquet(f"{table.path}/price_date={days_after_release(3)}")
    # Add a corrupt file outside the range so the read fails if that partition is opened.
    Path(table.path, f"price_date={days_after_release(4)}").mkdir()
    Path(
        table.path, f"price_date={days_after_release(4)}", "part-0.parquet"
    ).write_text("not Parquet")

    assert collect_sorted_rows(
        table.read_range(days_after_release(1), days_after_release(3))
    ) == [(days_after_release(1), 1, None), (days_after_release(3), 2, "y")]
    assert (
        table.read_range(days_after_release(2), days_after_release(2)).collect() == []
    )


def test_appends_only_dates_after_high_water_mark(table, rows):
    table.append_after_mark(rows((1, 1, "first"), (3, 1, "first")))
    files_before = list_parquet_files(table.path)
    batch_df = rows((2, 1, "late"), (3, 2, "late"), (4, 1, "new"))
    table.append_after_mark(batch_df)
    assert collect_sorted_rows(table.read(), "value") == [
        ("first",),
        ("first",),
        ("new",),
    ]
    assert files_before < list_parquet_files(table.path)

    files_before = list_parquet_files(table.path)
    table.append_after_mark(batch_df)
    assert list_parquet_files(table.path) == files_before


@pytest.mark.parametrize("stopped_write", ["append_after_mark", "replace"])
def test_load_recovers_from_crash_between_partitions(
    monkeypatch, table, rows, stopped_write
):
    table.append_after_mark(rows((0, 1, "a")))
    source_df = rows((0, 1, "a"), (1, 1, "b"), (2, 1, "c"))
    crash_on_next_write(monkeypatch, table, rows((2, 1, "c")))
    with pytest.raises(SimulatedCrash):
        getattr(table, stopped_write)(source_df)
    assert table.dates() == [days_after_release(0), days_after_release(2)]
    assert days_after_release(2) not in table.loaded_dates()
    with pytest.raises(IncompleteWriteError):
        table.require_whole()

    table.append_after_mark(source_df)
    table.require_whole()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)
    assert table.high_water_mark() == days_after_release(2)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((0, 1, "old"), (1, 1, "old"), (1, 2, "old")))
    untouched_files = {
        file
        for file in list_parquet_files(table.path)
        if str(days_after_release(0)) in file
    }
    for _ in range(2):
        table.upsert(rows((1, 2, None), (2, 1, "new")), ["key", "price_date"])
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            rows((0, 1, "old"), (1, 1, "old"), (1, 2, None), (2, 1, "new"))
        )
    assert untouched_files < list_parquet_files(table.path)


@pytest.mark.parametrize("moves_done", range(4))
def test_upsert_recovers_from_crash_during_partition_swap(
    monkeypatch, table, rows, moves_done
):
    table.replace(rows((1, 1, "bystander"), (1, 2, "old"), (2, 1, "bystander")))
    batch_df = rows((1, 2, "new"), (2, 2, "new"))
    original_move = Location.move_child
    remaining_moves = iter(range(moves_done))

    def crashing_move(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_child", crashing_move)
        table.upsert(batch_df, ["key", "price_date"])
    assert len(table.dates()) == 2 - moves_done % 2
    with pytest.raises(IncompleteWriteError):
        table.require_whole()

    table.upsert(batch_df, ["key", "price_date"])
    assert (
        collect_sorted_rows(table.read(), "value")
        == [("bystander",)] * 2 + [("new",)] * 2
    )


def test_upsert_writes_each_partition_once_and_keeps_previous_version(
    table, rows, tmp_path
):
    table.replace(rows((0, 1, "old"), (1, 1, "old"), (2, 1, "old")))
    table.upsert(rows((1, 1, "new"), (2, 2, "new")), ["key", "price_date"])
    assert (len(list_parquet_files(table.path)), len(list_parquet_files(tmp_path))) == (
        3,
        5,
    )
    (backup_dir,) = tmp_path.glob("*.state/merges/*/before")
    assert (
        collect_sorted_rows(
            DatePartitionedTable(table.spark, str(backup_dir), SCHEMA).read(), "value"
        )
        == [("old",)] * 2
    )


def test_failed_snapshot_replace_is_not_read_as_empty(spark, landing):
    snapshot = landing.snapshot("card_sets")
    sets_df = make_df(spark, "card_sets", [{"group_id": 1}])
    snapshot.replace(sets_df)
    failing_df = sets_df.repartition(1).withColumn(
        "group_id", F.expr("bigint('stopped' || group_id)")
    )
    with pytest.raises(Exception, match="stopped"):
        snapshot.replace(failing_df)
    with pytest.raises(IncompleteWriteError):
        landing.tables()["card_sets"]

    snapshot.replace(sets_df.limit(0))
    assert landing.tables()["card_sets"].collect() == []


@pytest.mark.parametrize("kind", [Table, DatePartitionedTable])
def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, rows, kind):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        kind(spark, str(tmp_path), SCHEMA).replace(rows((0, 1, "a")))
    assert (tmp_path / "thesis.txt").exists()
