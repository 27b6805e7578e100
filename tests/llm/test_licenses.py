"""Tests that the license scan detects notices at any position without false positives."""

import re

import pytest

from mintcurve.llm import queries
from mintcurve.llm.licenses import NOTICES, LicenseScanConfig, scan_licenses
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    make_random_text,
    read_table_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def collect_licenses(df) -> list[tuple]:
    rows = df.collect()
    assert all(row.has_license == bool(row.licenses) for row in rows)
    return [(row.doc_id, *row.licenses) for row in rows]


def test_detects_every_notice_at_every_window_offset(spark, whole_plan):
    cases = [
        (
            name,
            f"{make_random_text(offset, offset)} {notice.upper()}. {make_random_text(name, offset % 3 * 7)}",
        )
        for name, notice in NOTICES
        for offset in range(17)
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    assert to_multiset(collect_licenses(result_df)) == to_multiset(
        enumerate(name for name, _ in cases)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", whole_plan(result_df)
    )


def test_handles_edge_case_rows(spark):
    split_notice = f"under the MIT {make_random_text('gap', 60)} the MIT License"
    dual_license = (
        "Under the GNU General Public License, version 2, or under the MIT\nLicense"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "rights reserved"),
        (4, split_notice),
        (5, dual_license),
        (5, dual_license),
    ]
    rows += [
        (5, "nothing"),
        (None, f"{make_random_text('long', 50_000)} all rights reserved"),
    ]
    rows += [(6, "All rights reserved. " * 5000)]
    licensed = [
        *[(5, "GPL-2.0", "MIT")] * 2,
        (None, ALL_RIGHTS_RESERVED),
        (6, ALL_RIGHTS_RESERVED),
    ]
    actual = collect_licenses(scan_licenses(documents(spark, rows)))
    assert to_multiset(actual) == to_multiset([(1,), (2,), (3,), (4,), (5,), *licensed])


def test_long_template_containment_is_exact(spark):
    template = make_random_text("terms", 152)
    rows = [
        (
            edits,
            f"{make_random_text(edits, 40)} {replace_words(template, range(5, 5 + 10 * edits, 10))} the end",
        )
        for edits in (0, 1, 10, 11)
    ]
    result_df = scan_licenses(documents(spark, rows), [("Made-Up", template)])
    containments = {
        row.doc_id: [m.containment for m in row.matches] for row in result_df.collect()
    }
    assert containments == {0: [1], 1: [147 / 150], 10: [120 / 150], 11: []}


def test_handles_empty_corpus_or_template_list(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert collect_licenses(
        scan_licenses(documents(spark, [(1, "All rights reserved")]), [])
    ) == [(1,)]


def test_rejects_config_that_would_miss_notices(spark):
    with pytest.raises(ValueError, match="overlap"):
        LicenseScanConfig(window_words=8, stride=8)
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("Brief", "public domain")])


def test_query_matches_substring_search(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    notices = [(name, normalize(notice)) for name, notice in NOTICES]
    texts = [
        (n, normalize(text))
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (n, *sorted({name for name, notice in notices if notice in text}))
        for n, text in texts
    ]
    assert len({row[1:] for row in expected}) > 5
    assert to_multiset(
        collect_licenses(queries.license_notices(spark, sample_dir))
    ) == to_multiset(expected)
