"""Tests that source targets follow the weights up to their caps and sampling closely matches them."""

import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from mintcurve.llm import queries
from mintcurve.llm.mixing import Mixture, allocate_copies, mix_sources, named_weights
from tests.llm.corpus import to_multiset, documents, read_table_rows


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 3 * sizes[source])
    return targets


def assert_standard_mix(allocations: list, rows: list[tuple]) -> None:
    expected_sizes = [
        (n, len(re.findall(r"[^\x20\x09-\x0D]+", t or "")), s) for n, t, _, s in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in allocations
    ) == to_multiset(expected_sizes)
    by_source = {
        source: [row for row in allocations if row.source == source]
        for *_, source in rows
    }
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        group, full_epochs = by_source[source], math.floor(
            target / max(sizes[source], 1)
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        for row in group:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size <= 3 * row.size
            assert row.copies in ((full_epochs, full_epochs + 1) if row.size else (0,))


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(6)
    counts = {"B": 3, "a": 300, "b": 40, "é": 25, "": 2, None: 30, "😀": 60, "～": 5}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w\xa0x " * rng.randint(1, 90), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "a"),
        (901, " \n", None, "blank"),
        (902, "w " * 9000, None, "a"),
    ]
    return rows + [(None, "no id", None, "b"), *[(903, "twice", None, "b")] * 2]


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = make_edge_case_corpus()
    allocations = allocate_copies(
        documents(spark, rows), queries.STANDARD_MIXTURE
    ).collect()
    assert_standard_mix(allocations, rows)

    docs = documents(spark, reversed(rows), partitions=7)
    mixed_df = mix_sources(docs, queries.STANDARD_MIXTURE)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id") == to_multiset(
        (row.doc_id,) for row in allocations for _ in range(row.copies)
    )


def test_inclusion_odds_are_proportional_to_priority(spark):
    rows = [(n, "w " * (1 + n % 2), None, "big") for n in range(40_000)] + [
        (-1, "w", None, "none")
    ]
    length_weighted_mixture = Mixture(
        named_weights({"big": 1}), budget=0.4, priority=lambda size: F.pow(size, 2)
    )
    allocations = allocate_copies(
        documents(spark, rows), length_weighted_mixture
    ).collect()
    sampled_counts = Counter(row.size for row in allocations if row.copies)
    short_odds, long_odds = (
        sampled_counts[size] / (20_000 - sampled_counts[size]) for size in (1, 2)
    )
    assert long_odds / short_odds == pytest.approx(4, rel=0.08)
    assert sum(row.taken for row in allocations) == pytest.approx(0.4 * 60_001, abs=1)
    assert [row.copies for row in allocations if row.source == "none"] == [0]


def test_short_documents_fill_remaining_budget_at_cutoff(spark):
    sizes = [5000] * 10 + [20] * 400
    rows = [(n, "w " * size, None, "only") for n, size in enumerate(sizes)]
    length_weighted_mixture = Mixture(
        named_weights({"only": 1}), budget=0.3, priority=lambda size: F.pow(size, 6)
    )
    allocations = allocate_copies(
        documents(spark, rows), length_weighted_mixture
    ).collect()
    assert allocations[0].target == pytest.approx(17_400)
    assert Counter(row.size for row in allocations if row.copies) == {5000: 3, 20: 120}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    allocations_df = allocate_copies(documents(spark, rows), queries.STANDARD_MIXTURE)
    assert to_multiset(allocations_df) == to_multiset(
        (1, 0, 0, 0, 0, None, 0) for _ in rows
    )


def test_query_meets_source_targets(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")
    assert_standard_mix(queries.source_mix(spark, sample_dir).collect(), rows)
