"""Parquet tables whose writes can be interrupted and retried without losing or duplicating rows.

Each table has one writer at a time. Files are only ever deleted by Spark's own overwrite, and a
directory that contains anything other than table files is never overwritten.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mintcurve.functions.dates import is_in_dates
from mintcurve.functions.keys import (
    KEY_COLUMN,
    PRINTING_COLUMNS,
    PRINTING_DAY_COLUMNS,
    printing_key,
)
from mintcurve.operators.incremental import batch_dates, distinct_dates, upsert_by_key
from mintcurve.operators.layout import (
    deduplicate_by_date_range,
    deduplicate_with_minimal_shuffle,
    deduplicate_by_range,
    is_clustered,
)
from mintcurve.runtime import cached, limit_listing_parallelism, enable_shuffle_cleanup
from mintcurve.sources.files import Location

_START_MARKER = "start"

# Unlike the default codec, zstd halves the size of the hex keys, which make up most of a partition.
_CODEC = "zstd"

# An upsert broadcasts at most this many keys at a time.
_BROADCAST_KEYS = 200_000

# Matches the files and directories that Spark creates in a table directory.
_TABLE_FILE_PATTERN = (
    r"part-.*\.parquet|\w+=[\d-]+|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class IncompleteWriteError(RuntimeError):
    """Raised when a required table has not been completely written."""


class Table:
    """A directory of Parquet files with an explicit schema. Columns are matched by name."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def require_whole(self) -> None:
        """Raise if an overwrite was interrupted, so partial output is not read as the full table."""
        # Even an empty table has a file, and Spark removes _temporary when the write finishes.
        names = Location(self.spark, self.path).children()
        if not names or "_temporary" in names:
            raise IncompleteWriteError(
                f"{self.path} is incomplete; run the job that writes it"
            )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._scan([self.path] if self.exists() else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._refuse_other_files()
        writer = df.selectExpr(*self.columns).write
        with enable_shuffle_cleanup(df.sparkSession):
            writer.parquet(self.path, mode="overwrite", compression=_CODEC)

    def _refuse_other_files(self) -> None:
        names = Location(self.spark, self.path).children()
        if unexpected := [
            name for name in names if not re.fullmatch(_TABLE_FILE_PATTERN, name)
        ]:
            raise FileExistsError(
                f"will not replace {self.path}, which holds {unexpected[0]}"
            )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders:
            return reader.parquet().limit(0)
        with limit_listing_parallelism(self.spark):
            return (
                reader.option("basePath", self.path)
                .parquet(*folders)
                .selectExpr(*self.columns)
            )


class DatePartitionedTable(Table):
    """A table with one ``<date_column>=YYYY-MM-DD`` partition directory per date.

    Spark stages a partition's files and then moves the directory into place, so a partition is
    either complete or absent. A job can still stop between partitions. Where that would lose rows,
    the write first records its intent in ``<path>.state`` so that the next write can recover.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str = "price_date",
    ):
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self._open_load = Location(spark, f"{self.path}.state/loading_after")
        self._open_merge = Location(spark, f"{self.path}.state/merging")
        self._held_mark = Location(spark, f"{self.path}.state/mark")
        self._by_batch = Location(spark, f"{self.path}.state/by_batch")

    def require_whole(self) -> None:
        if (
            not self.exists()
            or self._open_load.read_note()
            or self._open_merge.read_note()
        ):
            raise IncompleteWriteError(
                f"{self.path} is incomplete; run the job that writes it"
            )

    def dates(self) -> list[date]:
        """Return the sorted partition dates, using only the directory names."""
        prefix = f"{self.date_column}="
        names = Location(self.spark, self.path).children()
        return sorted(
            date.fromisoformat(n[len(prefix) :]) for n in names if n.startswith(prefix)
        )

    def pending_dates(self) -> list[date]:
        """Return the dates staged by an interrupted merge, which the next write will commit."""
        if not (merge_subdir := self._open_merge.read_note()):
            return []
        staging_path = f"{self.path}.state/{merge_subdir}/after"
        return DatePartitionedTable(
            self.spark, staging_path, self.schema, self.date_column
        ).dates()

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for ``dates``. Other partitions are neither listed nor scanned."""
        existing_dates = sorted(set(dates).intersection(self.dates()))
        return self._scan(
            [f"{self.path}/{self.date_column}={day}" for day in existing_dates]
        )

    def read_range(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read the partitions from ``start`` to ``end``, inclusive."""
        return self.read_dates(day for day in self.dates() if start <= day <= end)

    def versions(self) -> dict[date, str]:
        """Return a per-partition fingerprint that changes on every write. No files are opened."""
        if not self.dates():
            return {}
        with limit_listing_parallelism(self.spark):
            files = self.spark.read.load(self.path, "binaryFile")
        fingerprint = F.expr("hex(bit_xor(xxhash64(path, length, modificationTime)))")
        return dict(files.groupBy(self.date_column).agg(fingerprint).collect())

    def high_water_mark(self) -> date | None:
        """Return the latest loaded date, or None. Dates from an incomplete load are ignored."""
        saved_watermark = self._open_load.read_note() or self._held_mark.read_note()
        if not saved_watermark:
            return max(self.dates(), default=None)
        return (
            None
            if saved_watermark == _START_MARKER
            else date.fromisoformat(saved_watermark)
        )

    def hold_mark(self, watermark: date | None) -> None:
        """Pin the high-water mark so that only loads advance it, not merges of later dates."""
        self._held_mark.write_note(_serialize_watermark(watermark))

    def advance_mark(self, loaded: DataFrame) -> None:
        """Advance a pinned high-water mark to the latest date in ``loaded``."""
        if self._held_mark.read_note():
            latest_date = loaded.agg(F.max(self.date_column)).first()[0]
            self.hold_mark(
                max(filter(None, [latest_date, self.high_water_mark()]), default=None)
            )

    def loaded_dates(self) -> list[date]:
        """Return the partition dates up to and including the high-water mark."""
        watermark = self.high_water_mark()
        return [day for day in self.dates() if watermark and day <= watermark]

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table. Input that is ``clustered`` by date is not shuffled."""
        self._refuse_other_files()
        with self._loading_after(None):
            self._open_merge.write_note("")
            self._held_mark.write_note("")
            partitioned = self._in_place(df) if clustered else self._by_date(df)
            self._write(partitioned, self.path, "static")

    def replace_dates(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite or add only the partitions in ``df``, which may be ``clustered`` by date."""
        if self._by_batch.read_note():
            raise FileExistsError(
                f"{self.path} belongs to a stream, which keeps it by batch"
            )
        self._finish_merge()
        partitioned = self._in_place(df) if clustered else self._by_date(df)
        self._write(partitioned, self.path, "dynamic")

    def complete_with(self, df: DataFrame, as_read: bool = False) -> None:
        """Backfill all missing or incorrect partitions from ``df`` and mark the load complete.

        Set ``as_read`` for unshuffled input, to skip repartitioning if it is clustered by date.
        """
        self.replace_dates(df, as_read and is_clustered(df, self.date_column))
        self._open_load.write_note("")

    def append_after_mark(self, df: DataFrame, as_read: bool = False) -> None:
        """Append rows dated strictly after the high-water mark, or all rows if there is no mark.

        The mark is a literal in the query plan, so Spark can prune the source. Set ``as_read`` for
        unshuffled input, to skip repartitioning if it is clustered by date.
        """
        self._finish_merge()
        watermark = self.high_water_mark()
        new_rows = df.filter(F.col(self.date_column) > watermark) if watermark else df
        with self._loading_after(watermark):
            self.replace_dates(
                new_rows, as_read and is_clustered(new_rows, self.date_column)
            )
        self.advance_mark(new_rows)

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Upsert whole rows by key, reading and rewriting only the affected partitions."""
        self.merge(batch, partial(upsert_by_key, keys=keys))

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the batch's date partitions as ``merge_fn(their existing rows, batch)``.

        Each partition is written once to a staging directory and then swapped with the existing
        one, which is kept in ``<path>.state/merges`` as the previous version. An interrupted merge
        may be retried, so ``merge_fn`` must be idempotent.
        """
        self._finish_merge()
        existing_dates = set(self.dates())
        if not existing_dates:
            self.replace_dates(merge_fn(self._scan([]), batch))
            return
        with cached(batch):
            affected_dates = existing_dates.intersection(
                distinct_dates(batch, self.date_column)
            )
            merged = merge_fn(self.read_dates(affected_dates), batch)
            if not affected_dates:
                self.replace_dates(merged)
                return
            self._swap_in([self._rebalanced(merged)])

    def _swap_in(self, chunks: Iterable[DataFrame]) -> None:
        """Stage all ``chunks``, which must have disjoint dates, then commit their partitions."""
        merge_subdir = f"merges/{uuid.uuid4().hex}"
        for chunk in chunks:
            self._write(chunk, f"{self.path}.state/{merge_subdir}/after", "dynamic")
        self._open_merge.write_note(merge_subdir)
        self._finish_merge()

    def _finish_merge(self) -> None:
        if not (merge_subdir := self._open_merge.read_note()):
            return
        table_dir = Location(self.spark, self.path)
        backup_dir = Location(self.spark, f"{self.path}.state/{merge_subdir}/before")
        staging_dir = Location(self.spark, f"{self.path}.state/{merge_subdir}/after")
        existing_names = set(table_dir.children())
        for name in staging_dir.children():
            if name.startswith(f"{self.date_column}="):
                if name in existing_names:
                    table_dir.move_child(name, backup_dir)
                staging_dir.move_child(name, table_dir)
        self._open_merge.write_note("")

    @contextmanager
    def _loading_after(self, watermark: date | None) -> Iterator[None]:
        self._open_load.write_note(_serialize_watermark(watermark))
        yield
        self._open_load.write_note("")

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = (
            df.selectExpr(*self.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*self._partition_columns())
        )
        with enable_shuffle_cleanup(df.sparkSession):
            writer.parquet(path, compression=_CODEC)

    def _by_date(self, df: DataFrame) -> DataFrame:
        return self._rebalanced(df)

    def _in_place(self, df: DataFrame) -> DataFrame:
        return df

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so small partitions get one file and large ones span many tasks."""
        return df.hint("rebalance", self.date_column)

    def _partition_columns(self) -> list[str]:
        return [self.date_column]


class BatchPartitionedTable(DatePartitionedTable):
    """A streaming sink table, partitioned by date and then by micro-batch ID.

    Adding a batch never rewrites earlier ones, and a replayed batch overwrites its own partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str = "price_date",
    ):
        super().__init__(spark, path, f"{schema}, batch_id bigint", date_column)

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        self._by_batch.write_note("yes")
        with_batch_id = df.withColumn("batch_id", F.lit(batch_id))
        self._write(self._by_date(with_batch_id), self.path, "dynamic")

    def _partition_columns(self) -> list[str]:
        return [self.date_column, "batch_id"]


class PrintingDayTable(DatePartitionedTable):
    """A table with one row per printing and day.

    Input with product ID and printing type columns may contain duplicates. A single shuffle both
    partitions by date and deduplicates, and the long printing key is derived afterwards. If the
    input is already clustered by date, little more than the duplicates is shuffled.
    """

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Upsert whole rows by key, reading and rewriting only the affected partitions.

        Existing rows are copied from file to file, one group of dates at a time. They are shuffled
        only for dates where the batch has too many keys to broadcast.
        """
        self._finish_merge()
        if not self.dates():
            self.replace_dates(upsert_by_key(batch.limit(0), batch, keys))
            return
        if _has_printing_columns(batch):
            batch = _recompute_printing_key(
                batch.dropDuplicates(list(PRINTING_DAY_COLUMNS))
            )
        with cached(
            batch.drop(*set(batch.columns).difference(self.columns))
        ) as incoming:
            self._swap_in(self._upserted(incoming, keys))

    def _upserted(self, batch: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
        def get_upsert_inputs(dates: list[date]) -> tuple[DataFrame, DataFrame]:
            return self.read_dates(dates), batch.filter(
                is_in_dates(self.date_column, dates)
            )

        row_counts = dict(batch.groupBy(self.date_column).count().collect())
        broadcast_counts = {
            day: count for day, count in row_counts.items() if count <= _BROADCAST_KEYS
        }
        for dates in batch_dates(broadcast_counts, _BROADCAST_KEYS):
            yield upsert_by_key(
                *get_upsert_inputs(dates), keys, in_place_by=self.date_column
            )
        if shuffle_dates := sorted(row_counts.keys() - broadcast_counts.keys()):
            yield self._rebalanced(
                upsert_by_key(*get_upsert_inputs(shuffle_dates), keys)
            )

    def _by_date(self, df: DataFrame) -> DataFrame:
        if not _has_printing_columns(df):
            return super()._by_date(df)
        return _recompute_printing_key(
            deduplicate_by_range(df, [self.date_column, *PRINTING_COLUMNS])
        )

    def _in_place(self, df: DataFrame) -> DataFrame:
        if not _has_printing_columns(df):
            return df
        return _recompute_printing_key(
            deduplicate_with_minimal_shuffle(df, [self.date_column, *PRINTING_COLUMNS])
        )


class CompactPrintingDayTable(PrintingDayTable):
    """A table that stores product ID and printing type, and derives the printing key on read.

    Keys are unique within a partition, so they would take twice the space of all other columns
    combined. Rows without a product ID and printing type keep their stored key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, f"{schema}, product_id bigint, printing_type string"
        )

    def read(self) -> DataFrame:
        return super().read().drop(*PRINTING_COLUMNS)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return (
            super()
            ._scan(folders)
            .withColumn(KEY_COLUMN, F.coalesce(KEY_COLUMN, printing_key()))
        )

    def _by_date(self, df: DataFrame) -> DataFrame:
        if not _has_printing_columns(df):
            return super()._by_date(df)
        return _recompute_printing_key(
            deduplicate_by_date_range(df, [self.date_column, *PRINTING_COLUMNS])
        )

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        if _has_printing_columns(df):
            null_overrides = {
                KEY_COLUMN: F.expr(
                    f"if(product_id IS NULL OR printing_type IS NULL, {KEY_COLUMN}, NULL)"
                )
            }
        else:
            null_overrides = {
                "product_id": F.expr("bigint(NULL)"),
                "printing_type": F.expr("string(NULL)"),
            }
        super()._write(df.withColumns(null_overrides), path, overwrite_mode)


class StagedPriceTable(DatePartitionedTable):
    """A table derived row by row from the landed prices."""

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Repartition by date, unless the source is already partitioned or clustered by date."""
        source_file = df.select(F.input_file_name()).first()
        is_date_partitioned = (
            source_file is not None and f"/{self.date_column}=" in source_file[0]
        )
        if is_date_partitioned or is_clustered(df, self.date_column):
            return df
        return _recompute_printing_key(super()._by_date(df))


def _has_printing_columns(df: DataFrame) -> bool:
    return set(PRINTING_COLUMNS).issubset(df.columns)


def _recompute_printing_key(df: DataFrame) -> DataFrame:
    """Recompute the key if its source columns exist, keeping it out of the preceding shuffle."""
    return (
        df.withColumn(KEY_COLUMN, printing_key()) if _has_printing_columns(df) else df
    )


def _serialize_watermark(watermark: date | None) -> str:
    return watermark.isoformat() if watermark else _START_MARKER
