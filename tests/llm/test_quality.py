import math
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from tapemill.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tapemill.llm.quality import drop_low_quality, score_quality
from tapemill.llm.queries import quality_verdicts
from tests.llm.corpora import documents, generate_text, collect_tuples, split_words

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_verdicts_agree_with_held_out_labels(spark, sample_folder, sample_texts):
    verdicts_df = quality_verdicts(spark, sample_folder)
    assert sorted(collect_tuples(verdicts_df, *BASE_COLUMNS)) == sorted(
        reference_metrics(*row) for row in sample_texts.items()
    )
    predictions = dict(
        collect_tuples(verdicts_df.filter("not base_failed"), "doc_id", "kept")
    )
    labels = [
        row
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
        if row["doc_id"] in predictions
    ]
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]]) for row in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_metrics_at_boundary_values(spark):
    def make_unique_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        "a " * 8,
        "a " * 9,
        make_unique_words(19),
        make_unique_words(20),
        "x\n\n \nx\n \nx \nx\r\n",
        "#a|b <😀>",
        "a b " * 5,
    ]
    texts += [
        f"{make_unique_words(n_repeated)} {make_unique_words(n_filler, 'v')} {make_unique_words(n_repeated)}"
        for n_repeated, n_filler in [(7, 9), (9, 42), (9, 41)]
    ]
    rows = list(enumerate(texts))
    actual = sorted(
        collect_tuples(score_quality(documents(spark, rows)), *BASE_COLUMNS)
    )
    assert actual == [reference_metrics(*row) for row in rows]
    assert [row[5:] for row in actual[-3:]] == [(0, False), (18, False), (18, True)]


def test_label_model_recovers_true_accuracies():
    accuracy_on_good = [0.98, 0.9, 0.7, 0.95]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.3]

    def likelihood(votes: tuple, accuracies: list[float], true_label: int) -> float:
        vote_probs = [
            {
                true_label: 0.8 * accuracy,
                -true_label: 0.8 * (1 - accuracy),
                ABSTAIN: 0.2,
            }
            for accuracy in accuracies
        ]
        return math.prod(probs[vote] for probs, vote in zip(vote_probs, votes))

    pattern_counts = {
        votes: round(
            1e7
            * (
                0.7 * likelihood(votes, accuracy_on_good, GOOD)
                + 0.3 * likelihood(votes, accuracy_on_bad, BAD)
            )
        )
        for votes in product((GOOD, ABSTAIN, BAD), repeat=4)
    }
    model = fit_label_model(pattern_counts, 4)
    fitted_params = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert fitted_params == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.005
    )


def test_rejection_requires_multiple_bad_votes(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(60)]
    # Synthetic noise: harmless divider lines, and uppercase text with symbols after every word.
    divider_texts = [
        generate_text(seed, 150).replace("\n", "\nnext\n") for seed in range(60, 66)
    ]
    low_quality_texts = [
        generate_text(seed, 150).upper().replace(" ", "### ") for seed in range(70, 85)
    ]
    rows = list(
        enumerate(
            clean_texts
            + divider_texts
            + low_quality_texts
            + low_quality_texts[:1] * 100
        )
    )
    scored_rows = score_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.kept for row in scored_rows] == [True] * 66 + [False] * 115
    assert any(BAD in row.votes for row in scored_rows[60:66]) and not any(
        row.base_failed for row in scored_rows
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        drop_low_quality(
            documents(
                spark, [(seed, generate_text(seed, 20 + seed)) for seed in range(400)]
            )
        ).count()
        == 400
    )


def test_scores_edge_case_rows_individually(awkward):
    rows, docs = awkward
    filtered_df = drop_low_quality(docs)
    assert Counter(collect_tuples(score_quality(docs), *BASE_COLUMNS)) == Counter(
        reference_metrics(*row) for row in rows
    )
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(collect_tuples(filtered_df, "doc_id", "text")) == Counter(
        row for row in rows if len(split_words(row[1])) >= 20
    )
