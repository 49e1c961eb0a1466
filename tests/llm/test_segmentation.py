import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tapemill.llm.batches import read_tokenizer
from tapemill.llm.lattice import PieceVocabulary
from tapemill.llm.queries import sampled_segmentations
from tapemill.llm.segmentation import decode_pieces, sample_segmentations
from tests.llm.corpora import documents, generate_text, collect_tuples

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(read_tokenizer(MODEL_FILE))


def enumerate_segmentations(
    text: str, vocabulary: PieceVocabulary, alpha: float
) -> dict[tuple, float]:
    """Return every possible segmentation of the text, mapped to its probability."""
    processor = SentencePieceProcessor(model_proto=read_tokenizer(MODEL_FILE))

    def segment(remaining: str) -> list[tuple]:
        candidates = [
            (processor.piece_to_id(remaining[:length]), remaining[length:])
            for length in range(1, len(remaining) + 1)
        ]
        return (
            [
                (piece_id, *suffix_ids)
                for piece_id, suffix in candidates
                if piece_id
                for suffix_ids in segment(suffix)
            ]
            if remaining
            else [()]
        )

    normalized_text = f" {text}".replace(" ", "▁")
    weights = {
        ids: math.exp(alpha * vocabulary.scores[list(ids)].sum())
        for ids in segment(normalized_text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_all_segmentations_when_sample_count_exceeds_total(spark, vocabulary):
    expected = enumerate_segmentations("the cat", vocabulary, 0.3)
    samples = sample_segmentations(
        documents(spark, [(1, "the cat")]), vocabulary, 100, alpha=0.3
    ).collect()
    assert 20 < len(samples) == len(expected) < 100
    assert {tuple(row.ids): math.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert all(row.log_inclusion == 0 for row in samples)


def test_samples_are_drawn_without_replacement_and_inclusion_scores_are_unbiased(
    spark, vocabulary
):
    num_trials = 6000
    probs = enumerate_segmentations("in the", vocabulary, 0.15)
    docs = documents(spark, [(doc_id, "in the") for doc_id in range(num_trials)])
    samples = sample_segmentations(docs, vocabulary, 3, alpha=0.15).collect()
    counts = Counter((row.sample, tuple(row.ids)) for row in samples)
    estimates = Counter()
    for row in samples:
        estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        for sample_index, expected in enumerate([prob, second_draw_prob]):
            assert abs(
                counts[sample_index, ids] / num_trials - expected
            ) < 4.5 * math.sqrt(expected / num_trials)
        assert abs(estimates[ids] - prob) < 5 * math.sqrt(prob / num_trials)


def test_samples_depend_on_id_and_seed_but_not_partitioning(spark, vocabulary):
    rows = [(doc_id, generate_text(doc_id % 3, 60)) for doc_id in range(12)]
    baseline, repartitioned, reseeded = (
        sorted(
            collect_tuples(
                sample_segmentations(
                    documents(spark, rows, num_partitions), vocabulary, seed=seed
                )
            )
        )
        for num_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert baseline == repartitioned
    assert len({tuple(row[2]) for row in baseline + reseeded}) == 72


def test_sentencepiece_decodes_samples_to_original_text(
    spark, sample_folder, sample_texts
):
    samples = sampled_segmentations(spark, sample_folder).toArrow().to_pydict()
    decoded = SentencePieceProcessor(model_proto=read_tokenizer(MODEL_FILE)).decode(
        samples["ids"]
    )
    assert decoded == [sample_texts[doc_id] for doc_id in samples["doc_id"]] and all(
        samples["round_trip"]
    )
    assert len(set(zip(samples["doc_id"], map(tuple, samples["ids"])))) == 3 * len(
        sample_texts
    )
    assert (
        np.isfinite(samples["log_inclusion"]).all()
        and max(samples["log_inclusion"]) <= 0
    )


def test_edge_case_rows_round_trip(awkward, vocabulary):
    rows, docs = awkward
    decoded_df = sample_segmentations(docs, vocabulary, 2).select(
        "doc_id", decode_pieces(col("ids"), vocabulary)
    )
    assert Counter(collect_tuples(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in rows for _ in range(2 if text else 1)
    )


def test_whitespace_special_tokens_and_long_runs_round_trip(spark, vocabulary):
    rows = list(
        enumerate(
            ["", " ", "  a  ", "▁x <s> <0x41> ﬁ 𠜎", "a" * 3000, " " * 700, "梦" * 5000]
        )
    )
    for num_partitions in (1, len(rows)):
        sampled_df = sample_segmentations(
            documents(spark, rows, num_partitions), vocabulary
        )
        assert set(
            collect_tuples(
                sampled_df.select("doc_id", decode_pieces(col("ids"), vocabulary))
            )
        ) == set(rows)


def test_decoding_skips_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.spellings.index(b" the")
    lead_byte_id = int(vocabulary.byte_pieces[0xC3])
    rows = [
        ([1, word_id, None, -1, 10**6, word_id, 2],),
        ([lead_byte_id],),
        ([],),
        (None,),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    assert collect_tuples(ids_df.select(decode_pieces(col("ids"), vocabulary))) == [
        ("the the",),
        ("\ufffd",),
        ("",),
        (None,),
    ]
