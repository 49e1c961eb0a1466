import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tapemill.llm import tokens
from tapemill.llm.batches import read_tokenizer
from tapemill.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from tapemill.llm.queries import pack_documents, packed_pieces
from tapemill.llm.tokens import Vocabulary, tokenize_into_pieces
from tests.llm.corpora import documents, generate_text, collect_tuples


def encode_token_ids(
    texts: list[str | None], tokenizer_file: str = "word_bpe_49k.json"
) -> list[bytes]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer(tokenizer_file))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads from sequential best-fit decreasing packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def assert_packed(packed_rows: list, rows: list[tuple]) -> None:
    expected = Counter(
        (doc_id, piece, start // 4, len(chunk) // 4, zlib.crc32(chunk))
        for (doc_id, _), ids in zip(rows, encode_token_ids([text for _, text in rows]))
        for piece, start in enumerate(range(0, len(ids), 4 * 4096))
        for chunk in [ids[start : start + 4 * 4096]]
    )
    assert Counter(row[:5] for row in packed_rows) == expected
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_best_fit(
        [row.length for row in packed_rows], 4096
    )


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
@settings(max_examples=300, deadline=None)
def test_plan_matches_sequential_best_fit(case):
    capacity, lengths = case
    runs = plan_best_fit(Counter(lengths), capacity)
    loads = defaultdict(int)
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        run = max(run for run in runs if run.first_rank <= rank)
        sequence, position = divmod(rank - run.first_rank, run.per_sequence)
        assert loads[run.first_sequence + sequence] == run.offset + position * length
        loads[run.first_sequence + sequence] += length
    assert sorted(loads.values()) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 4097)}, 4096)
        )
        < 50_000
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_plan_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        plan_best_fit({length: 1}, 8)


def test_packed_pieces_query_matches_reference(spark, sample_folder, sample_texts):
    assert_packed(
        packed_pieces(spark, sample_folder).collect(), list(sample_texts.items())
    )


def test_packs_all_edge_case_rows(awkward):
    rows, docs = awkward
    assert_packed(pack_documents(docs).collect(), rows)


def test_per_word_encoding_and_max_length_splits_match_reference(spark):
    texts = [
        "a " * 4095,
        "a " * 4096,
        "it's x<|endoftext|>y <|ENDOFTEXT|> e \u0301e\u0301 ΟΔΟΣ İ\u2003\xa012,5 ''s",
    ]
    fragments = [
        *map(chr, range(0x180)),
        *"sS'' .,aZé",
        "'ll",
        "\u0301",
        "\u0338",
        "<|endoftext|>",
        "the",
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments + [" "] * 100, k=3_000))
        for seed in range(30)
    ]
    rows = list(enumerate(texts))
    assert_packed(pack_documents(documents(spark, rows)).collect(), rows)


def test_token_cache_size_is_bounded_for_long_words(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 10_000)
    cache = tokens._TokenCache(str.encode)
    words = [f"{i:01000}" for i in range(100)] * 2
    assert cache.of_all(words).to_pylist() == [word.encode() for word in words]
    assert len(cache) <= 5


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    vocabulary = Vocabulary(
        read_tokenizer("byte_bpe_50k.json"), end_id=1, splits_words=True
    )
    with pytest.raises(PythonException, match="each run of letters"):
        tokenize_into_pieces(documents(spark, [(1, "a b")], 1), vocabulary, 8).collect()


def test_assembled_sequences_round_trip_document_tokens(spark):
    texts = [generate_text(i, 3 * i) for i in range(20)]
    tokenizer_file = "byte_bpe_50k.json"
    rows = list(enumerate(texts))
    vocabulary = Vocabulary(read_tokenizer(tokenizer_file), end_id=1)
    baseline_df, repartitioned_df = (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, rows, num_partitions), vocabulary, max_length=64
            ),
            capacity=64,
        )
        for num_partitions in (1, 4)
    )
    assert sorted(collect_tuples(baseline_df)) == sorted(
        collect_tuples(repartitioned_df)
    )
    chunks = sorted(
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(baseline_df).collect()
        for piece in sequence.pieces
    )
    assert [
        b"".join(ids for doc_id, _, ids in chunks if doc_id == i) for i in range(20)
    ] == encode_token_ids(texts, tokenizer_file)
