import re
from collections import Counter

import pytest

from tapemill.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tapemill.llm.licenses import scan_licenses
from tapemill.llm.queries import license_report
from tests.llm.corpora import documents, generate_text, collect_tuples

LICENSE_WORDS = [f"w{number}" for number in range(20)]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def scan_license_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    scanned_rows = (
        scan_licenses(documents(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.label, span.start, span.end, round(span.score, 3))
            for span in row.licenses
        ]
        for row in scanned_rows
    ]


def test_report_matches_brute_force_search(spark, sample_folder, sample_texts):
    report = license_report(spark, sample_folder).collect()
    assert len(report) == len(sample_texts) and any(row.n_base for row in report)
    for row in report:
        words = split_words(sample_texts[row.doc_id])
        matches = [
            (position, phrase.label)
            for phrase in BASE_PHRASES
            for phrase_words in [phrase.wording.split()]
            for position in range(len(words))
            if words[position : position + len(phrase_words)] == phrase_words
        ]
        positions = [position for position, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(positions, default=None)
        last = max(positions, default=None)
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        assert ("mit" in row.labels) == ("MIT License" in sample_texts[row.doc_id])


def test_exact_phrases_match_every_occurrence_on_word_boundaries(spark):
    texts = [
        "CC-BY cc_by, x cc\nby",
        "occ by; cc byé; all rights are reserved",
        "general public",
    ]
    assert scan_license_spans(spark, texts) == [
        [("cc-by", 0, 2, 1), ("cc-by", 2, 4, 1), ("cc-by", 5, 7, 1)],
        [],
        [],
    ]


def test_fuzzy_matches_are_merged_across_diagonals_and_scored(spark):
    variants = [
        ["x", *LICENSE_WORDS[:10], "new", "words", *LICENSE_WORDS[10:]],
        LICENSE_WORDS[:8] + LICENSE_WORDS[11:],
        [*LICENSE_WORDS[:9], "other", *LICENSE_WORDS[10:]],
        LICENSE_WORDS + LICENSE_WORDS,
        LICENSE_WORDS[:13],
        LICENSE_WORDS[5:10]
        + LICENSE_WORDS[:5]
        + LICENSE_WORDS[15:]
        + LICENSE_WORDS[10:15],
    ]
    spans_per_doc = scan_license_spans(
        spark,
        [" ".join(words) for words in variants],
        templates=[LicenseTemplate("t", " ".join(LICENSE_WORDS), 0.7)],
    )
    repeated_spans = [("t", 0, 20, 1), ("t", 20, 40, 1)]
    assert spans_per_doc == [
        [("t", 1, 23, 0.909)],
        [("t", 0, 17, 0.85)],
        [("t", 0, 20, 0.95)],
        repeated_spans,
        [],
        [],
    ]


def test_detects_every_notice_at_end_of_long_text(spark):
    prefix = generate_text(0, 20_000)
    spans_per_doc = scan_license_spans(
        spark,
        [
            f"{prefix}\n# " + notice.wording.upper().replace(" ", "\n# ")
            for notice in NOTICES
        ],
    )
    for notice, spans in zip(NOTICES, spans_per_doc):
        assert (
            notice.label,
            20_000,
            20_000 + len(split_words(notice.wording)),
            1,
        ) in spans


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    rows = [
        (1, "cc by"),
        (1, "cc by"),
        (1, "x cc by"),
        (1, "none"),
        (None, "x y cc by"),
        (None, None),
    ]
    scanned_rows = scan_licenses(documents(spark, rows)).collect()
    actual = Counter(
        (row.text, *(span.start for span in row.licenses)) for row in scanned_rows
    )
    assert actual == Counter(
        [
            ("cc by", 0),
            ("cc by", 0),
            ("x cc by", 1),
            ("none",),
            ("x y cc by", 2),
            (None,),
        ]
    )


def test_preserves_all_edge_case_rows(awkward):
    rows, docs_df = awkward
    scanned_rows = collect_tuples(
        scan_licenses(docs_df), "doc_id", "n_words", "licenses"
    )
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text in rows)
    assert Counter(row[:2] for row in scanned_rows if row[2] == []) == expected


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("t", "--")])
