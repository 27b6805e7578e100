from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from mintcurve.definitions import sql_definition
from mintcurve.llm import documents


@pytest.fixture
def stated_result(sample_dir) -> Callable[[str], pa.Table]:
    """Return a function that runs a query's reference SQL against the sample documents."""

    def run_query(name: str) -> pa.Table:
        with duckdb.connect() as conn:
            conn.read_parquet(str(Path(sample_dir, "documents.parquet"))).to_view(
                "documents"
            )
            return conn.sql(sql_definition(name)).to_arrow_table()

    return run_query


@pytest.fixture
def whole_plan(monkeypatch, capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures the physical plans of all checkpoints, then the result's."""
    original_checkpointed = documents.checkpointed

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain()
        return original_checkpointed(df)

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(documents, "checkpointed", explain_and_checkpoint)
    return capture_plan
