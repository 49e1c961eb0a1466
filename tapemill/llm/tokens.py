"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tapemill.llm.batches import set_default_arrow_batch_size, split_batches
from tapemill.llm.columns import text_or_empty

ID_BYTES = 4

_BATCH_BYTES = 2**23
_MOST_REMEMBERED = 2**20
_MOST_REMEMBERED_BYTES = 2**25

# A stem is a word's leading run of Latin letters, if it ends the word or precedes an ASCII digit or punctuation mark.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_STEM_AND_REST = rf"^(?P<stem>{_LETTER}+)(?P<rest>[!-@].*)?$"
_LETTERS = "".join(re.findall(_LETTER, bytes(range(256)).decode("latin-1")))

_PIECE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and the end-of-document token id.

    Set ``splits_words`` only if the tokenizer discards whitespace and encodes each run of letters independently. Words
    are then encoded once per task instead of once per occurrence, which is many times faster.
    """

    definition: bytes
    end_id: int
    splits_words: bool = False

    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(
                {**json.loads(self.definition), "truncation": None, "padding": None}
            )
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


class _TokenCache(dict[str, bytes]):
    """A cache of token ids that is populated on lookup and cleared when full.

    Both entry count and total size are capped, since in a script without spaces one word can be a whole paragraph.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode, self._size = encode, 0

    def __missing__(self, text: str) -> bytes:
        if len(self) >= _MOST_REMEMBERED or self._size >= _MOST_REMEMBERED_BYTES:
            self.clear()
            self._size = 0
        ids = self[text] = self._encode(text)
        self._size += len(text) + len(ids)
        return ids

    def of_all(self, texts: list[str]) -> pa.Array:
        return pa.array(list(map(self.__getitem__, texts)), pa.binary())


class _WordEncoder:
    """Encodes a batch of texts by tokenizing each distinct word once.

    Normalisation and pre-tokenization dominate a tokenizer's run time. For stems they reduce to a per-letter mapping,
    so stems are passed directly to the tokenizer's model. Everything else goes through the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        tokenize = tokenizer.model.tokenize
        letters = [
            normalizer.normalize_str(letter) if normalizer else letter
            for letter in _LETTERS
        ]
        mapped_letters = [
            pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter
            for letter in letters
        ]
        self._spellings = dict(zip(map(ord, _LETTERS), mapped_letters))
        self._stems = _TokenCache(
            lambda stem: _pack_token_ids([token.id for token in tokenize(stem)])
        )
        self._rests = _TokenCache(partial(_encode_text, tokenizer))
        test_text = f"{_LETTERS}, it's 42 Words"
        if self.encode(pa.array([test_text])) != [_encode_text(tokenizer, test_text)]:
            raise ValueError(
                "The tokenizer does not encode each run of letters on its own."
            )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        stems, suffixes = pc.extract_regex(words, _STEM_AND_REST).flatten()
        stems = stems.fill_null("").dictionary_encode()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        normalized_stems = (
            " ".join(stems.dictionary.to_numpy(False))
            .translate(self._spellings)
            .split(" ")
        )
        stem_ids = self._stems.of_all(normalized_stems)
        suffix_ids = self._rests.of_all(suffixes.dictionary.to_pylist())
        return pc.binary_join_element_wise(
            stem_ids.take(stems.indices), suffix_ids.take(suffixes.indices), b""
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.ListArray.from_arrays(
            word_lists.offsets, self._ids_of(words.dictionary).take(words.indices)
        )
        return pc.binary_join(ids, b"").to_pylist()


def _make_encoder(
    tokenizer: Tokenizer, splits_words: bool
) -> Callable[[pa.Array], list[bytes]]:
    if splits_words:
        return _WordEncoder(tokenizer).encode
    return lambda texts: [_encode_text(tokenizer, text) for text in texts.to_pylist()]


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_length`` tokens.

    Output columns are ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    Each document is encoded without special tokens, then the end id is appended. Documents longer than ``max_length``
    are split into full-length pieces and a remainder. A null or empty text yields only the end id. Every row is
    tokenized, including duplicates and rows with a null id.
    """
    # A broadcast variable is loaded once per Python worker, regardless of how many tasks the worker runs.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        vocabulary.tokenizer()
    )
    splits_words = vocabulary.splits_words
    end_token = _pack_token_ids([vocabulary.end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(broadcast_tokenizer.value, splits_words)
        for batch in split_batches(batches, _BATCH_BYTES):
            pieces = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids += end_token
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    piece_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE))

    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
