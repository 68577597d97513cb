"""Exact corpus-wide counts of the hashed keys in texts, joined back to those texts.

A corpus has about as many keys as words, too many for one row per key. Texts are therefore
partitioned into chunks of bounded size, and each chunk sends its distinct keys, packed into arrays,
to the hash buckets that count them. A bucket receives at most one entry per key from each chunk,
however frequent the key is.
"""

from collections.abc import Callable
from math import ceil, isqrt
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm.kernels.ragged import Ragged, changes, sizes_to_offsets, find_runs
from rillworks.session import get_shuffle_task_count

_CHUNK_BYTES = 6 * 2**20
_ROW_OVERHEAD_BYTES = 32
_CHUNKS_PER_TASK = 16


class Occurrences(Protocol):
    """A 64-bit key and a 32-bit mark per occurrence in a chunk. `marks` is empty if unused."""

    keys: np.ndarray
    marks: np.ndarray


def measure_corpus_bytes(texts: DataFrame) -> int:
    """Return the uncompressed size in bytes, plus a per-row overhead so that empty texts count."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    return texts.agg(F.sum(row_bytes)).first()[0] or 0


def with_corpus_counts[T: Occurrences](
    texts: DataFrame,
    size_bytes: int,
    extract_keys: Callable[[pa.Table], T],
    process_chunk: Callable[[pa.Table, T, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Return the rows of `process_chunk(chunk, occurrences, counts, marks)` per chunk of `texts`.

    For each key in `extract_keys(chunk).keys`, `counts` holds its corpus-wide count and `marks` its
    corpus-wide minimum mark. Hash collisions occasionally merge two keys, consistently across
    chunks, so counts are never underestimated and a count of 1 is exact. `size_bytes` is
    `measure_corpus_bytes(texts)`.
    """
    n_tasks = get_shuffle_task_count(texts.sparkSession)
    # Use smaller chunks for a small corpus so that every task gets several.
    n_chunks = max(
        ceil(size_bytes / _CHUNK_BYTES), min(4 * n_tasks, isqrt(size_bytes) // 32), 1
    )
    n_tasks = min(max(n_tasks, n_chunks // _CHUNKS_PER_TASK), n_chunks)

    def compute_partial_counts(chunk: pa.Table) -> pa.Table:
        occurrences = extract_keys(chunk)
        keys, _, counts, marks = _aggregate_by_key(
            occurrences.keys, np.ones(len(occurrences.keys)), occurrences.marks
        )
        buckets = ((keys >> 32) * n_chunks >> 32).astype(np.int64)
        starts, sizes = find_runs(changes(buckets))
        keys_by_bucket = Ragged(keys.astype(np.uint32), sizes_to_offsets(sizes))
        return pa.table(
            {
                "chunk": np.full(len(starts), chunk["chunk"][0].as_py()),
                "bucket": buckets[starts],
                "keys": keys_by_bucket.to_arrow(),
                **_pack_counts(keys_by_bucket, counts, marks),
            }
        )

    def apply_totals(chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        occurrences = extract_keys(chunk)
        chunk_totals = chunk_totals.sort_by("bucket")
        inverse = np.unique(occurrences.keys, return_inverse=True)[1]
        counts, marks = _unpack_counts(chunk_totals)
        return process_chunk(
            chunk, occurrences, counts[inverse], marks[inverse] if len(marks) else marks
        )

    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks))
    chunks = (
        texts.withColumn("chunk", chunk_id)
        .repartition(n_tasks, "chunk")
        .groupBy("chunk")
    )
    counts_schema = "chunk long, bucket long, counts binary, marks binary"
    partial_counts = chunks.applyInArrow(
        compute_partial_counts, f"{counts_schema}, keys binary"
    )
    totals = (
        partial_counts.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_compute_totals_per_chunk, counts_schema)
    )
    totals_by_chunk = totals.repartition(n_tasks, "chunk").groupBy("chunk")
    return chunks.cogroup(totals_by_chunk).applyInArrow(apply_totals, schema)


def _compute_totals_per_chunk(offers: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each chunk's totals in its original key order."""
    keys_by_chunk = Ragged.from_arrow(offers["keys"], np.uint32)
    _, inverse, counts, marks = _aggregate_by_key(
        keys_by_chunk.values, *_unpack_counts(offers)
    )
    packed_totals = _pack_counts(
        keys_by_chunk, counts[inverse], marks[inverse] if len(marks) else marks
    )
    return pa.table(
        {"chunk": offers["chunk"], "bucket": offers["bucket"], **packed_totals}
    )


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, inverse indices, and each key's total count and minimum mark."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=2**32 - 1).astype(np.uint32)
    min_marks = np.full(len(distinct_keys) if len(marks) else 0, 2**32 - 1, np.uint32)
    np.minimum.at(min_marks, inverse[: len(marks)], marks)
    return distinct_keys, inverse, totals, min_marks


def _pack_counts(
    grouped_keys: Ragged, counts: np.ndarray, marks: np.ndarray
) -> dict[str, pa.Array]:
    null_marks = pa.nulls(len(grouped_keys), pa.binary())
    return {
        "counts": grouped_keys.with_values(counts).to_arrow(),
        "marks": (
            grouped_keys.with_values(marks).to_arrow() if len(marks) else null_marks
        ),
    }


def _unpack_counts(packed: pa.Table) -> list[np.ndarray]:
    return [
        Ragged.from_arrow(packed[name], np.uint32).values
        for name in ("counts", "marks")
    ]
