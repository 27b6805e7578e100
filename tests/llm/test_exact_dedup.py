"""Test that chunk-based exact deduplication matches direct text comparison."""

import re

import pytest
from pyspark.sql import functions as F

from mintcurve.llm import queries
from mintcurve.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import to_multiset, documents, make_random_text

LONG_TEXT = ".\n".join(make_random_text(line, 20) for line in range(3000))
ROWS = [
    *[(1, "same"), (2, "same"), (2, "same"), (None, "same")],
    *[(3, None), (4, "")],
    *[(5, "Same"), (5, "same "), (None, "alone")],
    *[(6, LONG_TEXT), (7, LONG_TEXT), (8, LONG_TEXT + "!")],
    *[(9, "a😀" * 30_000), (10, "a😀" * 30_000)],
    *[(11, "a" * 4096 + "b" * 4096), (12, "b" * 4096 + "a" * 4096)],
]
EXPECTED_GROUPS = [
    *[(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False)],
    *[(3, 4, 2, False), (4, 4, 2, True)],
    *[(5, 5, 1, True), (5, 5, 1, True), (None, None, 1, True)],
    *[(6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)],
    *[(9, 10, 2, False), (10, 10, 2, True)],
    *[(11, 11, 1, True), (12, 12, 1, True)],
]


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda chunk: F.length(chunk) % 2])
def test_handles_edge_cases_and_hash_collisions(spark, whole_plan, chunk_hash):
    groups = exact_duplicates(documents(spark, ROWS), chunk_hash=chunk_hash)
    assert to_multiset(groups) == to_multiset(EXPECTED_GROUPS)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", whole_plan(groups))


def test_keeps_one_row_per_group_and_shuffles_full_rows_once(spark, capsys):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        row for row, group in zip(ROWS, EXPECTED_GROUPS) if group[3]
    )
    deduped_df.explain("formatted")
    row_shuffle_pattern = r"\) Exchange\nInput \[\d\]: \[key#\d+, row#"
    assert len(re.findall(row_shuffle_pattern, capsys.readouterr().out)) == 1


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [LONG_TEXT, "An insertion of some length. " * 7 + LONG_TEXT]
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    chunks = [
        row[0] for row in docs.select(content_defined_chunks(F.col("text"))).collect()
    ]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert all(512 <= len(chunk) <= 4096 for chunk in chunks[0][:-1])
    assert len(set(chunks[0]) & set(chunks[1])) > 0.9 * len(chunks[0])


def test_empty_corpus(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, stated_result):
    groups = queries.exact_duplicate_groups(spark, sample_dir)
    assert_same_rows(groups, stated_result("exact_duplicate_groups"))
