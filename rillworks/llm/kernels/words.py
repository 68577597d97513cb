"""Tokenisation of UTF-8 text into 64-bit hashes of words and word n-grams."""

import numpy as np
import pyarrow as pa
import xxhash

from rillworks.llm.kernels.ragged import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup table from byte to character class. A word is a run of bytes of the same non-zero class.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint_view(data: np.ndarray, width: int = 8) -> np.ndarray:
    """View the `width` bytes at each position as an unsigned integer, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters only."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_words(
    texts: Ragged, class_table: bytes = NON_SPACE
) -> tuple[Ragged, np.ndarray]:
    """Return each text's word start offsets in `texts.values` and the word lengths in bytes."""
    byte_classes = translate(texts.values, class_table)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        boundaries[word_runs + 1] - starts,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    windows = sliding_uint_view(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    spans = np.repeat(long_spans, n_tail_chunks)
    tail_hashes = hash_chunks(starts[spans] + offsets, sizes[spans] - offsets)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes


def ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the n-gram starting at each word, truncating n-grams at the end of the row."""
    positions = np.arange(len(words.values)) + words.rows * (n - 1)
    n_windows = len(positions) + len(words) * (n - 1)
    padded = np.zeros(n_windows + n, np.uint64)
    padded[positions] = words.values
    hashes = padded[:n_windows].copy()
    for shift in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : n_windows + shift]
    return words.with_values(mix(hashes[positions]))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes over `shingle_size` lowercased words.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    parts = []
    for part in map(Ragged.from_arrow, iter_slices(texts)):
        starts, sizes = find_words(part)
        words = starts.with_values(
            hash_spans(fold_case(part.values), starts.values, sizes)
        )
        n_shingles = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
        shingles = Ragged.cut_from(
            ngrams(words, shingle_size).values, words.offsets[:-1], n_shingles
        )
        parts.append(shingles.tally()[0])
    return Ragged.stack(parts)


def compute_set_digests(sets: Ragged, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each row's values and size, or null for an empty row."""
    sized_rows = zip(sets, sizes.tolist())
    digests = [
        xxhash.xxh3_128_digest(row, size) if len(row) else None
        for row, size in sized_rows
    ]
    return pa.array(digests, pa.binary())
