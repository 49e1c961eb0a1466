import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_intdigest

from tapemill.llm import substring_dedup
from tapemill.llm.queries import repeated_passage_cuts
from tapemill.llm.queries_sql import REPEATED_PASSAGE_CUTS
from tapemill.llm.recompression import NO_ANCHOR, select_window_anchors
from tapemill.llm.rows import document_key
from tapemill.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, generate_text, collect_tuples, split_words


def assert_duplicate_spans_removed(rows: list[tuple], cleaned_df, window: int) -> None:
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            *(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    actual = collect_tuples(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    assert Counter((*row[:3], *split_words(row[3])) for row in actual) == expected


def hash_words(words) -> np.ndarray:
    return np.array([xxh3_64_intdigest(word.encode()) for word in words], np.uint64)


@given(
    st.text("abcde", min_size=35, max_size=70),
    st.lists(st.text("abcde", max_size=9), min_size=3, max_size=3),
)
@settings(max_examples=300, deadline=None)
def test_identical_windows_get_same_anchor_regardless_of_context(passage, contexts):
    text, key_by_window = passage.join(contexts), {}
    anchors, keys = select_window_anchors(hash_words(text), 35)
    for start in range(len(text) - 34):
        key = None if anchors[start] == NO_ANCHOR else keys[anchors[start]]
        assert key_by_window.setdefault(text[start : start + 35], key) == key


def test_non_repeating_text_is_covered_by_few_unique_anchors():
    anchors, keys = select_window_anchors(
        hash_words(generate_text(0, 20_000).split()), 35
    )
    used_anchors = np.unique(anchors[anchors != NO_ANCHOR])
    assert (
        len(set(keys[used_anchors])) == len(used_anchors) < 20_000 / 7
        and np.mean(anchors == NO_ANCHOR) < 0.01
    )


def test_query_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        repeated_passage_cuts(spark, sample_folder),
        REPEATED_PASSAGE_CUTS,
        sample_folder,
    )


@pytest.mark.parametrize("window", [1, 12, 35])
def test_removes_runs_periodic_text_and_passages_near_window_size(spark, window):
    rng = random.Random(window)
    texts = ["a " * window, "b " * (window + 1), "c d " * window, "e " * (window - 1)]
    for i in range(60):
        shared_passage = generate_text(i, window - 1 + i % 4)
        texts += [
            f"{generate_text(rng.random(), rng.randrange(9))} {shared_passage} {generate_text(rng.random(), suffix_length)}"
            for suffix_length in (0, 40)
        ]
        texts.append(" ".join(rng.choices("xy", [1, i % 9 + 1], k=200)))
    rows = list(enumerate(texts))
    assert_duplicate_spans_removed(
        rows, remove_repeated_passages(documents(spark, rows), window), window
    )


def select_key_and_text(docs):
    return docs.select(document_key(), col("text").cast("binary").alias("text"))


@pytest.mark.parametrize("crowded_from", [1, 4, 10**6])
def test_deduplicates_exact_and_edited_copies_regardless_of_hot_key_threshold(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(substring_dedup, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(substring_dedup, "_MIN_SAMPLED_STRETCHES", crowded_from)
    rng, texts = random.Random(0), []
    for i in range(40):
        words = generate_text(i, 150).split()
        texts += [" ".join(words)] * (i % 4)
        for _ in range(i % 3):
            texts.append(
                " ".join(
                    word if rng.random() < 0.98 else str(rng.random()) for word in words
                )
            )
    rows = list(enumerate(texts))
    rows += rows[::9] * 2
    assert_duplicate_spans_removed(
        rows, remove_repeated_passages(documents(spark, rows)), 35
    )


def test_exact_duplicates_need_few_per_window_comparisons(spark):
    texts_df = select_key_and_text(
        documents(
            spark, [(doc_id, generate_text(doc_id // 2, 2_000)) for doc_id in range(20)]
        )
    )
    compared_spans = substring_dedup._compare_anchor_spans(
        substring_dedup._salt_anchor_spans(texts_df, 35)
    ).collect()
    assert sum(row.span[1] - row.span[0] for row in compared_spans) == 20 * (2_000 - 34)
    assert (
        sum(
            row.span[1] - row.span[0]
            for row in compared_spans
            if row.witness or row.doubtful
        )
        < 400
    )


def test_high_frequency_passage_is_salted_across_tasks(spark):
    docs = spark.range(8_000, numPartitions=8).select(
        col("id").alias("doc_id"), lit(generate_text(0, 40)).alias("text")
    )
    bucket_counts_df = (
        substring_dedup._salt_anchor_spans(select_key_and_text(docs), 35)
        .groupBy("symbol", "cell")
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] == 1_000


def test_preserves_whitespace_between_remaining_words(spark):
    cleaned_df = remove_repeated_passages(
        documents(spark, [(1, " p\tq\na b  c\nr\n"), (2, "a\nb c")]), window=3
    )
    assert collect_tuples(cleaned_df.orderBy("doc_id"), "text", "removed") == [
        (" p\tq\nr\n", [(2, 5)]),
        ("", [(0, 3)]),
    ]


def test_returns_all_edge_case_rows(awkward):
    rows, docs = awkward
    assert_duplicate_spans_removed(rows, remove_repeated_passages(docs), 35)
