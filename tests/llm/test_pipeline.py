"""Tests that each pipeline stage removes only the rows it targets. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mintcurve.llm.documents import stored
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    make_random_text,
    read_table_rows,
)

BENCHMARK_ITEM = make_random_text("benchmark item", 20)


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_injected_rows_are_removed_at_expected_stage(spark, data_dir):
    rng = random.Random(8)
    clean_rows = [
        (n, make_random_text(n, 80), "en", rng.choice(["a", "b", None]))
        for n in range(100, 160)
    ]
    clean_rows += [
        (200, make_random_text("long", 30_000), None, "b"),
        (None, make_random_text("no id", 40), "en", "a"),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (1, None, "en", "a"),
            (2, "", None, None),
            (3, "12 34 --", "en", "a"),
        ],
        "exact_dedup": [
            (4, clean_rows[0][1], "en", "b"),
            clean_rows[1],
            (None, clean_rows[2][1], "en", "a"),
        ],
        "ngram_jaccard_join": [(300, replace_words(clean_rows[3][1], [40]), "en", "a")],
        "benchmark_decontamination": [
            (5, f"{make_random_text('leak', 300)} {BENCHMARK_ITEM}", "en", "a")
        ],
    }
    remaining = to_multiset(
        clean_rows + [row for rows in bad_rows_by_stage.values() for row in rows]
    )
    docs = documents(spark, remaining.elements())
    columns = docs.columns
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(bad_rows_by_stage)
    for name, stage in filter_stages:
        docs = stored(stage(spark, docs, data_dir))
        remaining -= to_multiset(bad_rows_by_stage[name])
        assert docs.columns == columns
        assert to_multiset(docs, *columns[:4]) == remaining, name

    copy_counts = to_multiset(mix_stage(spark, docs, data_dir), *columns[:4])
    assert copy_counts.keys() <= remaining.keys()
    assert {copy_counts[row] for row in clean_rows if row[3] != "b"} == {3}
    assert {copy_counts[row] for row in clean_rows if row[3] == "b"} <= {0, 1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    docs = documents(spark, [])
    result_df = stage(spark, docs, data_dir)
    assert (result_df.columns, result_df.collect()) == (docs.columns, [])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_non_orderable_columns(spark, data_dir, name, stage):
    docs = documents(
        spark, [(1, make_random_text(1, 30), "en", source) for source in "ba"]
    ).withColumns(
        {
            "meta": F.create_map(F.lit("from"), "source"),
            "raw": F.parse_json(F.lit("[1]")),
        }
    )
    results = stage(spark, docs, data_dir).collect()
    assert (
        {row.meta["from"] for row in results}
        == {row.source for row in results}
        >= {"a"}
    )
    if name in ("exact_dedup", "ngram_jaccard_join"):
        assert len(results) == 1


def test_sample_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    copy_counts = to_multiset(mixed_df)
    assert copy_counts.keys() <= set(
        read_table_rows(sample_dir, "documents", *mixed_df.columns)
    )
    assert 1 < max(copy_counts.values()) <= 3
    texts = [" ".join(row[1].split()) for row in copy_counts]
    assert len(set(texts)) == len(texts) > 500
    for (item,) in read_table_rows(sample_dir, "benchmark", "text"):
        assert not any(" ".join(item.split()) in text for text in texts)
