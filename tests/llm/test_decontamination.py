"""Test that the containment search matches a brute-force all-pairs comparison."""

import random
import re

import pytest

from mintcurve.llm import queries
from mintcurve.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from mintcurve.runtime import create_local_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    make_random_text,
    word_ngrams,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    (n, make_random_text(("item", n), num_words))
    for n, num_words in enumerate([5, 6, 9, 14, 29, 70, 300, 1500])
]
EDGE_CASE_ITEMS = [
    *BENCHMARK_ITEMS,
    BENCHMARK_ITEMS[3],
    (20, None),
    (21, ""),
    (22, "too short to tell"),
    (23, BENCHMARK_ITEMS[4][1]),
]


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_tokens = [
        (item_id, tokenize(text))
        for item_id, text in sorted(set(items))
        if tokenize(text)
    ]
    item_shingles = [
        (item_id, word_ngrams(tokens, min(len(tokens), 5)))
        for item_id, tokens in item_tokens
    ]
    widths = {min(len(tokens), 5) for _, tokens in item_tokens}
    result = []
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(word_ngrams(tokenize(text), width) for width in widths)
        )
        scores = [
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        ]
        matches = tuple(match for match in scores if match[1] >= 0.8)
        result.append(
            (
                doc_id,
                bool(matches),
                max((score for _, score in matches), default=0),
                matches,
            )
        )
    return result


def collect_matches(result_df) -> list[tuple]:
    return [(*row[:3], tuple(map(tuple, row.matches))) for row in result_df.collect()]


@pytest.fixture
def benchmark(spark):
    return lambda items: create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(max_index_bytes=10_000)]
)
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, benchmark, search
):
    rng = random.Random(4)
    texts = [None, "", "too short to tell", make_random_text("clean", 500)]
    for item_id, item in BENCHMARK_ITEMS:
        words = item.split()
        texts += [item, f"<p>{', '.join(words).upper()}</p>", " ".join(words[:-2])]
        positions = range(len(words))
        texts += [
            replace_words(item, rng.sample(positions, 1 + len(words) // n))
            for n in (15, 40)
        ]
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        texts += [f"{halves[1]} {make_random_text(item_id, 300)} {halves[0]}"]
    texts += [
        f"{make_random_text('long', 100_000)} {BENCHMARK_ITEMS[0][1]}\n{BENCHMARK_ITEMS[3][1]}"
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "another text"),
        (None, BENCHMARK_ITEMS[2][1]),
    ]
    expected = brute_force_contamination(rows, EDGE_CASE_ITEMS)
    assert 0.8 in {row[2] for row in expected}
    result_df = find_contamination(
        documents(spark, rows), benchmark(EDGE_CASE_ITEMS), search
    )
    assert to_multiset(collect_matches(result_df)) == to_multiset(expected)


def test_items_shorter_than_a_shingle_require_full_match(spark, benchmark):
    # The questions and the texts that quote them are synthetic.
    questions = [
        "Why?",
        "Define entropy.",
        "Who wrote Hamlet?",
        "Name the longest river.",
    ]
    items = benchmark(
        enumerate([*questions, "月亮为什么会发光？", "何時？", "ฟ้าสีอะไร", "?!"])
    )
    expected_matches = {
        "But WHY not": [0],
        "define, entropy": [1],
        "Quiz: who wrote Hamlet, and why? Name the longest river!": [0, 2, 3],
        "请问月亮为什么会发光呢": [4],
        "今は何時ですか": [5],
        "ท้องฟ้าสีอะไรครับ": [6],
        "Who wrote": [],
        "Hamlet wrote who? Name the longest rivers, whyever 月亮 ?!": [],
    }
    docs = documents(spark, enumerate(expected_matches), partitions=1)
    actual = sorted(collect_matches(find_contamination(docs, items)))
    assert [row[3] for row in actual] == [
        tuple((n, 1.0) for n in ids) for ids in expected_matches.values()
    ]
    assert to_multiset(drop_contaminated(docs, items), "doc_id") == to_multiset(
        [(6,), (7,)]
    )


def test_only_contaminated_rows_are_dropped(spark, benchmark):
    clean_rows = [(1, "a clean text"), (1, "a clean text"), (2, None), (None, "")]
    docs = documents(
        spark, [*clean_rows, (1, BENCHMARK_ITEMS[3][1]), (None, BENCHMARK_ITEMS[3][1])]
    )
    clean_df = drop_contaminated(docs, benchmark([(None, BENCHMARK_ITEMS[3][1])]))
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(clean_rows)


def test_empty_corpus_or_benchmark(spark, benchmark):
    assert (
        find_contamination(documents(spark, []), benchmark(BENCHMARK_ITEMS)).collect()
        == []
    )
    result_df = find_contamination(documents(spark, BENCHMARK_ITEMS[:1]), benchmark([]))
    assert collect_matches(result_df) == [(0, False, 0, ())]


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert any(row[1] for row in expected)
    assert to_multiset(
        collect_matches(queries.benchmark_contamination(spark, sample_dir))
    ) == to_multiset(expected)
