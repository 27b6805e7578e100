"""Test helpers for counting rows read, capturing writes and inspecting physical plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter

_EXPLAIN_LOCK = Lock()


def get_shuffle_inputs(df: DataFrame, column: str) -> list[str]:
    """Return the input columns of each shuffle in the plan whose input includes ``column``."""
    return get_operator_inputs(df, "Exchange", column)


def get_operator_inputs(df: DataFrame, operator: str, column: str) -> list[str]:
    """Return the input columns of each ``operator`` plan node whose input includes ``column``."""
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(rf"\) {operator}\nInput (.*)", plan.getvalue())
    return [columns for columns in inputs if f"{column}#" in columns]


@contextmanager
def writes_to(folder: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet in this block to paths containing ``folder``."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        if folder in path:
            written_dfs.append(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
