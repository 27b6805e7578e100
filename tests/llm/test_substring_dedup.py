"""Tests that line and passage deduplication keeps first occurrences and reports removed spans."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from mintcurve.llm import queries
from mintcurve.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.corpus import to_multiset, documents, make_random_text, read_table_rows


def brute_force_dedup_units(
    rows: list[tuple], separator: str, min_words: int
) -> list[tuple]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        body = (text or "").lstrip(" \t\r\n")
        segments = [text and text.removesuffix(body)]
        units = re.split(rf"({separator}\s*)", body, flags=re.ASCII)
        for unit, whitespace in zip(units[::2], [*units[1::2], ""]):
            words = tuple(unicodedata.normalize("NFKC", unit).lower().split())
            if len(words) < min_words or words not in seen:
                segments.append(unit + whitespace)
            seen.add(words)
        deduplicated[doc_id, text] = text and "".join(segments)
    return [(row[0], deduplicated[row]) for row in rows]


def assert_text_matches_removed_spans(result, original: str | None) -> None:
    boundaries = [offset for span in result.removed_spans for offset in span]
    assert boundaries == sorted(set(boundaries))
    removed_offsets = {
        offset for start, end in result.removed_spans for offset in range(start, end)
    }
    assert result.removed_chars == len(removed_offsets)
    assert result.text == (
        original
        and "".join(c for n, c in enumerate(original) if n not in removed_offsets)
    )


@pytest.mark.parametrize("paragraphs, separator", [(False, r"\n"), (True, r"\n\s*\n")])
def test_line_and_paragraph_dedup_matches_brute_force_on_edge_cases(
    spark, paragraphs, separator
):
    rng = random.Random(3)
    lines = [
        "The 😀 ﬁrst line",
        "the  😀 FIRST\tline ",
        "Éa b c",
        "éa B c",
        "too short",
        "x y z w",
    ]
    line_breaks = ["\n", "\r\n", "\n\n", "\n \n  "]
    texts = [
        "".join(
            rng.choice(lines) + rng.choice(line_breaks)
            for _ in range(rng.randint(1, 5))
        )
        + rng.choice(["", make_random_text(n, 4)])
        for n in range(60)
    ]
    long_text = "\n\n".join(make_random_text(n % 2000, 30) for n in range(4000))
    rows = list(enumerate([*texts, None, "", " \n ", f"\n {lines[0]}", long_text]))
    rows += [rows[0], rows[7], (None, texts[0])]
    config = SubstringDedupConfig(paragraphs, min_words=3, passage_words=None)
    results = remove_duplicate_substrings(documents(spark, rows), config).collect()
    assert to_multiset(row[:2] for row in results) == to_multiset(
        brute_force_dedup_units(rows, separator, 3)
    )
    for row in results:
        assert_text_matches_removed_spans(row, dict(rows)[row.doc_id])


def test_removes_duplicate_lines_regardless_of_length(spark):
    rows = list(
        enumerate(
            ["Home\nfirst text\nRead more", "HOME\nnext\n\ntext\nread  more", " \n"]
        )
    )
    expected = [rows[0], (1, "next\n\ntext\n"), rows[2]]
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "text"
    ) == to_multiset(expected)


def test_removes_duplicate_passage_within_line(spark):
    passages = [make_random_text(("passage", n), 50) for n in range(40)]
    sources = [
        f"{make_random_text(n, n)} {text} {make_random_text(-n - 1, 9)}"
        for n, text in enumerate(passages)
    ]
    duplicates = [f"Quoted here: {text.upper()} and so on" for text in passages]
    short_overlaps = [
        f"{make_random_text(('a', n), 30)} {make_random_text('brief', 31)} {make_random_text(('b', n), 30)}"
        for n in range(5)
    ]
    texts = [*sources, *duplicates, *short_overlaps, "spam " * 5000]
    results = sorted(
        remove_duplicate_substrings(documents(spark, enumerate(texts))).collect()
    )
    for row, text in zip(results, texts):
        assert_text_matches_removed_spans(row, text)
    assert [
        row.text for row in results[:40] + results[80:85]
    ] == sources + short_overlaps
    assert [row.text for row in results[40:80]] == ["Quoted here: and so on"] * 40
    # For a long run of one repeated word, only the first 32-word window is kept.
    assert results[-1].removed_spans == [(len("spam ") * 32, len("spam ") * 5000)]


@pytest.mark.parametrize(
    "units",
    [SubstringDedupConfig(), SubstringDedupConfig(passage_words=50, stretch_words=10)],
)
def test_removes_full_passage_when_first_occurrence_is_partial(spark, units):
    passages = [make_random_text(("passage", n), 70 + n).split() for n in range(30)]
    excerpts = [" ".join(words[10:60]) for words in passages]
    sources = [" ".join(words) for words in passages]
    duplicates = [
        f"😀{n} {text} and {sources[n - 1]} end{n}" for n, text in enumerate(sources)
    ]
    repeated_passages = [make_random_text(("loop", n), 60).split() for n in range(60)]
    repeating_texts = [
        " ".join([*words, *words, *words[:10], "end"]) for words in repeated_passages
    ]
    docs = documents(
        spark, enumerate([*excerpts, *sources, *duplicates, *repeating_texts])
    )
    assert [
        row.text for row in sorted(remove_duplicate_substrings(docs, units).collect())
    ] == [
        *excerpts,
        *(" ".join(words[:10] + words[60:]) for words in passages),
        *(f"😀{n} and end{n}" for n in range(30)),
        *(" ".join([*words, "end"]) for words in repeated_passages),
    ]


def test_removes_full_passages_in_every_block_of_large_batch(spark):
    prefixes = [f"{n:04}" * 25_000 for n in range(50)]
    rows = [
        (n, f"{prefix} {make_random_text(n % 7, 60)} end{n}")
        for n, prefix in enumerate(prefixes)
    ]
    expected = [*rows[:7], *((n, f"{prefixes[n]} end{n}") for n in range(7, 50))]
    result_df = remove_duplicate_substrings(documents(spark, rows, partitions=1))
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(expected)


def test_rank_determines_which_occurrence_is_kept(spark):
    docs = documents(
        spark, [(doc_id, make_random_text("line", 10)) for doc_id in (1, 2, 3, None)]
    )
    result_df = remove_duplicate_substrings(docs, rank=-F.col("doc_id"))
    assert to_multiset(result_df.filter("removed_chars = 0"), "doc_id") == to_multiset(
        [(3,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


def test_query_deduplicates_lines_and_preserves_vocabulary(spark, sample_dir):
    originals = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    results = queries.substring_dedup(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(originals)
    for row in results:
        assert_text_matches_removed_spans(row, originals[row.doc_id])
    before = "\n".join(originals.values()).lower()
    after = "\n".join(row.text for row in results).lower()
    lines_before, lines_after = (
        to_multiset(map(str.split, text.split("\n"))) for text in (before, after)
    )
    assert max(lines_after[line] for line in lines_before if line) == 1
    assert set(after.split()) == set(before.split())
