"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillworks.llm.kernels.ragged import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2**22
_WORD_CACHE_BYTES = 2**24
_ENCODE_BATCH_BYTES = 2**12

# Code point ranges for Latin (through Extended-A) and basic Cyrillic.
_COMMON_LETTERS = range(0x180), range(0x400, 0x460)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize `docs` and return one `doc_id, piece, start, length, ids` row per piece.

    Each document is encoded as its token ids followed by `end_id`. Documents longer than
    `max_length` are split into pieces of that length; the last piece may be shorter. `ids` holds
    little-endian uint32 values. `tokenizer_path` is a `tokenizers` JSON file, read on the driver.

    With `by_word`, each task caches the encoding of every distinct word, which is several times
    faster. This requires a tokenizer that drops whitespace and splits words from punctuation. Each
    task first checks this on a sample sentence and fails if the tokenizer is incompatible.

    Null or empty text yields one piece containing only `end_id`. Each row is a separate document,
    even if its id is null or duplicated. Other columns are ignored, and empty input yields empty
    output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, and each extra thread would hold a cache that is never freed.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (_CachingWordEncoder if by_word else _Encoder)(
            Tokenizer.from_str(tokenizer_broadcast.value)
        )
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                doc_ids = batch["doc_id"].slice(offset, len(texts))
                offset = offset + len(texts)
                yield _split_into_pieces(
                    doc_ids, encoder.encode(texts), max_length, end_id
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Ragged, max_length: int, end_id: int
) -> pa.RecordBatch:
    sizes = tokens.sizes + 1
    n_pieces = -(-sizes // max_length)
    rows = np.arange(len(sizes)).repeat(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(sizes), n_pieces)
    lengths = np.minimum(sizes[rows] - piece_idx * max_length, max_length)
    ids_with_eos = np.insert(tokens.values, tokens.offsets[1:], end_id)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": Ragged(ids_with_eos, sizes_to_offsets(lengths)).to_arrow(),
        }
    )


def _to_ragged(ids: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
        sizes_to_offsets([*map(len, ids)]),
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    for batch in iter_slices(texts.fill_null(""), _ENCODE_BATCH_BYTES):
        yield batch.to_numpy(zero_copy_only=False).tolist()


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_batches = (
            [encoding.ids for encoding in encode(batch)]
            for batch in _iter_text_batches(texts)
        )
        return Ragged.stack([*map(_to_ragged, id_batches)])


class _PlainWordEncoder:
    """Encodes words of common letters directly with the tokenizer's model, at a third of the cost.

    The pre-tokenizer never splits these words, and their letters are normalized independently, so a
    translation table can replace the normalizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model, self._spellings = tokenizer.model, {}
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        for letter in filter(str.isalpha, map(chr, chain(*_COMMON_LETTERS))):
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))
            if len(pre_tokens) == 1:
                self._spellings[ord(letter)] = pre_tokens[0][0]
        self.pattern = f"^[{''.join(map(chr, self._spellings))}]+$"

    def encode(self, words: pa.Array) -> Ragged:
        tokenize = self._model.tokenize
        translation_table = self._spellings
        id_batches = (
            [
                [token.id for token in tokenize(word.translate(translation_table))]
                for word in batch
            ]
            for batch in _iter_text_batches(words)
        )
        return Ragged.stack([*map(_to_ragged, id_batches)])


class _CachingWordEncoder:
    """Caches token ids per word and clears the cache when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = _Encoder(tokenizer)
        self._plain = _PlainWordEncoder(tokenizer)
        self._forget()
        sample = pa.array(
            [" It's  a trial,\tof 12 ÜnheardOfwörds.\n\nand (their) spaces... "]
        )
        if not np.array_equal(
            self.encode(sample).values, self._encoder.encode(sample).values
        ):
            raise ValueError("the tokenizer does not encode each word by itself")

    def encode(self, texts: pa.Array) -> Ragged:
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        n_cached = len(self._words)
        # Dictionary indices follow first-occurrence order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = Ragged.stack([self._ids, self._encode_new(self._words[n_cached:])])
        ids_per_word = self._ids.take(dict_encoded.indices[n_cached:].to_numpy())
        return Ragged(
            ids_per_word.values, ids_per_word.offsets[word_lists.offsets.to_numpy()]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), _to_ragged([])

    def _encode_new(self, words: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(words, self._plain.pattern)
        fallback_ids = self._encoder.encode(words.filter(pc.invert(is_plain)))
        plain_ids = self._plain.encode(words.filter(is_plain))
        positions = (
            pc.rank(is_plain, tiebreaker="first").to_numpy().astype(np.int64) - 1
        )
        return Ragged.stack([fallback_ids, plain_ids]).take(positions)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before a period or comma that follows a-z, leaving fewer distinct words."""
    text_bytes = Ragged.from_arrow(texts)
    data = text_bytes.values
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    offsets = text_bytes.offsets + np.searchsorted(punct_idx, text_bytes.offsets)
    return (
        Ragged(np.insert(data, punct_idx, ord(" ")), offsets)
        .to_arrow()
        .cast(pa.string())
    )
