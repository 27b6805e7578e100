"""Test automaton phrase counts against brute force, and language prediction by fewest phrases."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mintcurve.llm import queries
from mintcurve.llm.language import (
    LANE_BYTES,
    build_automaton,
    count_phrases,
    fit_languages,
)
from tests.llm.corpus import to_multiset, documents, make_random_text, read_table_rows

SAMPLES = {
    "de": "Der Hund schläft unter dem Tisch, während die Katze aus dem Fenster schaut.",
    "en": "The dog is sleeping under the table while the cat looks out of the window.",
    "ja": "猫が窓の外を見ている間、犬はテーブルの下で寝ています。",
    "ru": "Собака спит под столом, пока кошка смотрит в окно.",
}


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    phrase_count = 0
    for segment in (
        text[offset : offset + LANE_BYTES] for offset in range(0, len(text), LANE_BYTES)
    ):
        while segment:
            length = 1
            while length < len(segment) and segment[: length + 1] in sample:
                length += 1
            segment = segment[length:]
            phrase_count = phrase_count + 1
    return phrase_count


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("ab é", max_size=80), st.lists(st.text("abc é", max_size=40), min_size=1)
)
def test_phrase_counts_match_greedy_longest_match(sample, texts):
    texts = [*texts, "".join(texts) * 30]
    automaton = build_automaton(sample.encode())
    expected = [
        brute_force_phrase_count(text.encode(), sample.encode()) for text in texts
    ]
    assert count_phrases(pa.array(texts), [automaton])[:, 0].tolist() == expected


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(None, text, lang) for lang, text in SAMPLES.items()] * 2
    rows += [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "no label", None),
        (4, "unknown", "und"),
    ]
    return fit_languages(documents(spark, rows))


def test_predict_handles_edge_cases(spark, identifier):
    assert identifier.languages == sorted(SAMPLES)
    mostly_russian = SAMPLES["en"] * 3000 + SAMPLES["ru"] * 20_000
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 € 😀", "und"),
        (4, mostly_russian, "ru"),
    ]
    cases += [
        (5, "THE CAT", "en"),
        (5, "THE CAT", "en"),
        (5, "die Katze", "de"),
        (None, "犬", "ja"),
    ]
    predictions = identifier.predict(
        documents(spark, [(*case[:2], "de") for case in cases])
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        case[::2] for case in cases
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row[1] == "und")
        for row in predictions
    )


def test_ties_resolve_to_first_language_and_are_filtered_out(spark):
    model = fit_languages(documents(spark, [(1, "same text", lang) for lang in "dcba"]))
    docs = documents(spark, [(1, "same")])
    assert to_multiset(model.predict(docs)) == to_multiset([(1, "a", 0.25)])
    assert model.keep_identified(docs).collect() == []


def test_keep_identified_preserves_full_rows(spark, identifier):
    valid_rows = [(1, SAMPLES["en"]), (1, SAMPLES["en"]), (None, SAMPLES["ja"])]
    docs = documents(spark, [*valid_rows, (2, None), (3, ""), (4, "1 2 3")])
    identified_df = identifier.keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert to_multiset(identified_df, "doc_id", "text") == to_multiset(valid_rows)


def test_unseen_scripts_are_filtered_out(spark):
    labelled_rows = [(1, SAMPLES["en"], "en"), (2, SAMPLES["de"], "de")]
    docs = documents(
        spark, [*labelled_rows, (3, SAMPLES["ru"] * 50), (4, SAMPLES["ja"] * 50)]
    )
    assert to_multiset(
        fit_languages(docs).keep_identified(docs), "doc_id"
    ) == to_multiset([(1,), (2,)])


@pytest.mark.parametrize("text", ["a", "ok then"])
def test_language_with_tiny_sample_has_no_false_positives(spark, sample_dir, text):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "lang")
    model = fit_languages(documents(spark, [*rows, (-1, text, "xx")]))
    long_text_rows = [row for row in rows if len(row[1].split()) >= 10]
    assert (
        model.predict(documents(spark, long_text_rows))
        .filter("lang_pred = 'xx'")
        .count()
        == 0
    )


def test_empty_or_unlabelled_corpus(spark, identifier):
    assert identifier.predict(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "some words"), (2, "42")])
    untrained = fit_languages(docs)
    assert to_multiset(untrained.predict(docs)) == to_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert to_multiset(untrained.keep_identified(docs), "doc_id") == to_multiset([(1,)])


def test_sample_byte_budget_is_split_across_languages(spark):
    docs = documents(
        spark, [(n, make_random_text(n, 100), f"l{n % 4}") for n in range(400)]
    )
    automata = fit_languages(docs, total_sample_bytes=8000).automata.value
    assert [length for *_, length in automata] == [2000] * 4


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in labels
    )
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) / len(correct) > 0.95
