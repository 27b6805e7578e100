"""Test that the grouped prefix join finds the same edges as an all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from mintcurve.llm import queries
from mintcurve.llm.components import connected_components
from mintcurve.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_components,
)
from mintcurve.runtime import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    make_random_text,
    word_ngrams,
)


def brute_force_jaccard_join(
    rows: list[tuple], config: JaccardJoinConfig
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            word_ngrams(words, min(config.shingle_words, len(words)))
            if words
            else set()
        )
    threshold = Fraction(str(config.threshold))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for start, (doc_id, _) in enumerate(rows):
        visited = [start]
        for node in visited:
            visited += set(adjacency[node]).difference(visited)
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[start]),
                min(ids, default=None),
                len(adjacency[start]),
            )
        )
    return result


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    base = make_random_text("base", 120)
    drift_words = make_random_text("drift", 400).split()
    long_text = make_random_text("long", 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a a a a a a",
    ]
    texts += [
        "a a a a a a a a a",
        long_text,
        replace_words(long_text, range(0, 20_000, 90)),
        *[base] * 12,
    ]
    texts += [
        replace_words(base, rng.sample(range(120), rng.randint(1, 5)), n % 9)
        for n in range(90)
    ]
    texts += [f"{base} stamp{n}" for n in range(20)]
    texts += [
        " ".join(drift_words[offset : offset + 100]) for offset in range(0, 300, 6)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 12))) for _ in range(60)]
    # Similar texts below the threshold, first with and then without a text that connects them.
    for seed in ("bridged", "apart"):
        texts += [
            f"{make_random_text(seed, 23)} {make_random_text((seed, n), 3)}"
            for n in range(3)
        ]
    texts += [make_random_text("bridged", 23)]
    # Similarity of exactly 85% on 4-grams and 80% on 5-grams, and one word short of each.
    texts += [make_random_text("edge", num_words) for num_words in (23, 20)]
    texts += [make_random_text("short", num_words) for num_words in (23, 19)]
    texts += [make_random_text("other edge", num_words) for num_words in (24, 20)]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return (
        rows
        + rows[:5]
        + [(None, base), (None, "no id"), (None, "NO ID"), (rows[9][0], "other")]
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(4, 0.85),
        JaccardJoinConfig(5, 0.8, pack_documents=4),
        JaccardJoinConfig(2, 0.5),
    ],
)
def test_edge_cases_match_brute_force(spark, join):
    rows = make_edge_case_corpus()
    assert to_multiset(jaccard_components(documents(spark, rows), join)) == to_multiset(
        brute_force_jaccard_join(rows, join)
    )


def test_keeps_one_full_row_per_component(spark):
    text = make_random_text("kept", 200)
    retained_rows = [
        (1, replace_words(text, [50])),
        (4, None),
        (5, None),
        (6, ""),
        (None, "no id"),
        (1, "other"),
    ]
    docs = documents(
        spark,
        [
            *retained_rows,
            *retained_rows[:2],
            (2, text),
            (3, text.upper()[:-1]),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs, JaccardJoinConfig(threshold=0.8))
    assert deduped_df.columns == docs.columns
    # Case folding is ASCII-only, so the upper-case text, which is full of É, is not a duplicate.
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [*retained_rows, (3, text.upper()[:-1])]
    )


def test_empty_corpus(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 999) for leaf in range(500, 600)],
        (700, 700),
    ]
    components = connected_components(
        create_local_df(spark, edges * 2, "left long, right long")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert to_multiset(components) == to_multiset(expected)


def test_query_matches_reference_sql(spark, sample_dir, stated_result, whole_plan):
    components = queries.near_duplicate_components(spark, sample_dir)
    assert_same_rows(components, stated_result("near_duplicate_components"))
    plan = whole_plan(components)
    assert len(re.findall(r"Exchange \w+\(.*bucket", plan)) == 1
    assert not re.search("Cartesian|NestedLoop", plan)
