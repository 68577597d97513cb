"""Exact substring deduplication: remove passages that already occur in an earlier document.

A single suffix array over the whole corpus would be many times the corpus size. Instead:

1. Compute an anchor (minimizer) for each text window: the minimum hash of its shorter substrings.
   Equal windows have equal anchors, so count anchors corpus-wide and skip those that occur once.
2. Split the remaining text into pieces and partition them by a routing key that co-locates equal
   windows.
3. In each task, sort small shards of pieces, merge their Burrows-Wheeler transforms, and find each
   window's earliest document from the intervals with a long enough common prefix.
4. Join the duplicate windows back to their documents and remove them.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm.census import measure_corpus_bytes, with_corpus_counts
from rillworks.llm.kernels.bwt import SHARD_BYTES, min_owner_per_window
from rillworks.llm.kernels.ragged import (
    Ragged,
    changes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from rillworks.llm.kernels.words import hash_spans, sliding_uint_view, mix
from rillworks.llm.staging import Staging, materialize_result
from rillworks.session import get_shuffle_task_count

# Text around an anchor with at most this many occurrences is shuffled in long, merged pieces.
_RARE_ANCHOR_THRESHOLD = 12
_MIN_HOT_ANCHOR_COUNT = 500
_MERGE_BYTES = 5 * SHARD_BYTES
_SCAN_BYTES = 2**15

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PIECES_SCHEMA = (
    "doc_id long, text_hash long, start long, n_windows long, route long, piece binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, crowded_anchor: int = 2**15
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id, n_bytes, removed, kept` for each row of `docs`.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in a
    document with a smaller id. `removed` lists the maximal spans of such bytes as `start, end`.
    `kept` is the remaining text, as binary because a span boundary may split a character.
    Substrings are matched byte for byte against the original input.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document are
    kept, as are duplicate rows, since their ids are equal. Rows with a null id are excluded from
    matching. Other columns are ignored, and empty input yields empty output. To limit skew, text
    around a hot anchor (more than `crowded_anchor` occurrences, or too many for one task) is
    distributed across all tasks. This does not affect the result.
    """
    if not 16 <= min_bytes <= SHARD_BYTES // 2:
        raise ValueError(f"min_bytes must be from 16 to {SHARD_BYTES // 2}")
    # The hash distinguishes different texts that share an id.
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    texts_with_id = texts.where("doc_id IS NOT NULL")
    corpus_bytes = measure_corpus_bytes(texts_with_id)
    # Each occurrence adds a piece under two windows long, so this is a quarter of a task's share.
    per_task_limit = corpus_bytes // (
        8 * min_bytes * get_shuffle_task_count(docs.sparkSession)
    )
    hot_threshold = min(crowded_anchor, max(per_task_limit, _MIN_HOT_ANCHOR_COUNT))
    find_anchors = partial(_find_anchor_runs, min_bytes)
    extract_pieces = partial(_extract_pieces, min_bytes, hot_threshold)
    with Staging(docs.sparkSession, "substring-dedup") as staging:
        pieces = with_corpus_counts(
            texts_with_id, corpus_bytes, find_anchors, extract_pieces, _PIECES_SCHEMA
        )
        pieces = staging.table(pieces.withColumn("piece_hash", F.xxhash64("piece")))
        spans = materialize_result(
            _find_repeated_spans(pieces, min_bytes), "repeated-spans"
        )
    with_spans = texts.join(spans, ["doc_id", "text_hash"], "left").drop("text_hash")
    return with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )


def _find_repeated_spans(pieces: DataFrame, width: int) -> DataFrame:
    """Return each document's duplicate byte `spans`, sorted by start offset."""
    distinct_pieces = pieces.where("piece IS NOT NULL").groupBy(
        "route", "piece_hash", "piece"
    )
    distinct_pieces = distinct_pieces.agg(F.min("doc_id").alias("doc_id"))
    partitioned = distinct_pieces.repartition(
        get_shuffle_task_count(pieces.sparkSession), "route"
    )
    piece_repeats = partitioned.sortWithinPartitions("route").mapInArrow(
        partial(_find_duplicates_in_pieces, width),
        f"doc_id long, piece_hash long, repeats {_SPANS_TYPE}",
    )

    # A piece with no match in the left join occurs in full in an earlier document.
    end = (F.col("n_windows") + width - 1).alias("end")
    full_span = F.array(F.struct(F.lit(0).cast("long").alias("start"), end))
    joined = pieces.join(piece_repeats, ["doc_id", "piece_hash"], "left")
    repeats = joined.withColumn("repeat", F.explode(F.coalesce("repeats", full_span)))
    span = F.struct(
        *(
            (F.col("start") + F.col("repeat")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    by_document = repeats.groupBy("doc_id", "text_hash")
    return by_document.agg(F.sort_array(F.collect_list(span)).alias("spans"))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor; `starts` index into `texts.values`."""

    texts: Ragged
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    marks: np.ndarray


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about `width / 2` bytes."""
    n_words = width // 16
    words = sliding_uint_view(data).copy()
    hashes = np.zeros(len(data) - 8 * n_words + 1, np.uint64)
    for i in range(n_words):
        hashes = mix(hashes + words[8 * i : 8 * i + len(hashes)])
    covered = 1
    hashes_per_window = width - 8 * n_words + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(width: int, chunk: pa.Table) -> _AnchorRuns:
    texts = Ragged.from_arrow(chunk["text"])
    data = texts.values
    anchors = np.zeros(len(data) + 1, np.uint64)
    for offset in range(0, len(data) - width + 1, _SCAN_BYTES):
        block_anchors = _compute_anchors(
            data[offset : offset + _SCAN_BYTES + width - 1], width
        )
        anchors[offset : offset + len(block_anchors)] = block_anchors

    window_ends = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
    is_run_start = changes(anchors)
    is_run_start[texts.offsets] = is_run_start[window_ends] = True
    starts, sizes = find_runs(is_run_start[:-1])
    rows = _rows_at(texts, starts)

    # Periodic text has a constant anchor. Split long runs so that run counts reflect data size.
    n_splits = -(-sizes // width) * (starts < window_ends[rows])
    run_idx = np.arange(len(n_splits)).repeat(n_splits)
    split_offsets = width * concat_ranges(np.zeros_like(n_splits), n_splits)
    starts = starts[run_idx] + split_offsets
    sizes = np.minimum(sizes[run_idx] - split_offsets, width)

    # A mark identifies a text and a 16 KiB section of it. Adjacent anchors usually have the same
    # minimum mark.
    text_hashes = np.array(
        [xxhash.xxh32_intdigest(text) & ~15 for text in texts], np.int64
    )
    marks = (
        text_hashes[rows[run_idx]] | (starts - texts.offsets[rows[run_idx]]) >> 14 & 15
    )
    return _AnchorRuns(
        texts, starts, sizes, mix(anchors[starts]), marks.astype(np.uint32)
    )


def _extract_pieces(
    width: int,
    crowded_anchor: int,
    chunk: pa.Table,
    found: _AnchorRuns,
    counts: np.ndarray,
    marks: np.ndarray,
) -> pa.Table:
    """Extract the text around repeated anchors, giving equal windows the same routing key.

    Rare anchors are routed by their minimum mark, so a duplicated passage stays in one piece.
    Frequent anchors are routed by anchor key, and hot anchors by the hash of each window. A piece
    that also occurs in an earlier document of this chunk is a known duplicate, so its `route` and
    `piece` are null.
    """
    texts = found.texts
    shared_idx = np.flatnonzero(counts > 1)
    counts = counts[shared_idx]
    is_rare = counts <= _RARE_ANCHOR_THRESHOLD
    routes = np.where(is_rare, marks[shared_idx], found.keys[shared_idx])
    first_idx, starts, sizes = _merge_adjacent_ranges(
        found.starts[shared_idx], found.sizes[shared_idx], ~is_rare | changes(routes)
    )
    routes, is_hot = routes[first_idx], counts[first_idx] > crowded_anchor

    def slice_pieces(starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return Ragged.cut_from(texts.values, starts, sizes + width - 1).to_arrow()

    def build_table(
        starts: np.ndarray, sizes: np.ndarray, routes: np.ndarray | None
    ) -> pa.Table:
        rows = _rows_at(texts, starts)
        make_nulls = partial(pa.nulls, len(starts))
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "text_hash": chunk["text_hash"].take(rows),
                "start": starts - texts.offsets[rows],
                "n_windows": sizes,
                "route": (
                    make_nulls(pa.int64()) if routes is None else routes.view(np.int64)
                ),
                "piece": (
                    make_nulls(pa.binary())
                    if routes is None
                    else slice_pieces(starts, sizes)
                ),
            }
        )

    doc_ids = chunk["doc_id"].to_numpy()[_rows_at(texts, starts)]
    piece_codes = slice_pieces(starts, sizes).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(piece_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, piece_codes, doc_ids)
    is_duplicate = min_doc_ids[piece_codes] < doc_ids

    route_by_piece = ~is_duplicate & ~is_hot
    route_by_window = ~is_duplicate & is_hot
    window_starts = concat_ranges(starts[route_by_window], sizes[route_by_window])
    ones = np.ones_like(window_starts)
    return pa.concat_tables(
        [
            build_table(
                *_merge_adjacent_ranges(starts[is_duplicate], sizes[is_duplicate])[1:],
                None,
            ),
            build_table(
                starts[route_by_piece], sizes[route_by_piece], routes[route_by_piece]
            ),
            build_table(
                window_starts,
                ones,
                hash_spans(texts.values, window_starts, ones * width),
            ),
        ]
    )


def _merge_adjacent_ranges(
    starts: np.ndarray, sizes: np.ndarray, force_split: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each range into the previous one if they are adjacent, unless its `force_split` is set.

    Return the index of the first input range, the start and the size of each merged range.
    """
    first_idx = np.flatnonzero(force_split | (starts != np.roll(starts + sizes, 1)))
    return first_idx, starts[first_idx], np.add.reduceat(sizes, first_idx)


def _rows_at(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, positions, "right") - 1


def _rebatch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch route-sorted pieces into tables of a few shards each, without splitting a route."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        route_starts = np.flatnonzero(changes(table["route"].to_numpy()))
        split_points = route_starts[
            changes(
                Ragged.from_arrow(table["piece"]).offsets[route_starts] // _MERGE_BYTES
            )
        ]
        yield from (
            table[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = table[split_points[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_duplicates_in_pieces(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each piece, list the spans that also occur in a piece of an earlier document."""
    for table in _rebatch_by_route(batches):
        pieces = Ragged.from_arrow(
            pc.if_else(_is_on_shared_route(table), table["piece"], b"")
        )
        n_windows = np.maximum(pieces.sizes - width + 1, 0)
        window_starts = concat_ranges(pieces.offsets[:-1], n_windows)
        doc_ids = np.full(len(pieces.values), np.iinfo(np.int64).max)
        doc_ids[window_starts] = np.repeat(table["doc_id"].to_numpy(), n_windows)

        duplicate_starts = window_starts[
            (min_owner_per_window(pieces.values, doc_ids, width) < doc_ids)[
                window_starts
            ]
        ]
        _, starts, sizes = _merge_adjacent_ranges(
            duplicate_starts, np.ones_like(duplicate_starts)
        )
        relative_starts = starts - pieces.offsets[_rows_at(pieces, starts)]
        list_offsets = np.searchsorted(starts, pieces.offsets)
        repeats = _build_span_lists(
            list_offsets, relative_starts, relative_starts + sizes + width - 1
        )
        piece_repeats = table.select(["doc_id", "piece_hash"]).append_column(
            "repeats", repeats
        )
        yield from piece_repeats.to_batches()


def _is_on_shared_route(pieces: pa.Table) -> np.ndarray:
    """Return a mask of the pieces whose routing key is shared by multiple documents."""
    route_starts, sizes = find_runs(changes(pieces["route"].to_numpy()))
    doc_ids = pieces["doc_id"].to_numpy()
    return np.repeat(
        np.minimum.reduceat(doc_ids, route_starts)
        < np.maximum.reduceat(doc_ids, route_starts),
        sizes,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent or overlapping spans and remove the bytes they cover."""
    for batch in batches:
        texts, spans = Ragged.from_arrow(batch["text"]), batch["spans"]
        rows = spans.value_parent_indices().to_numpy()
        starts, ends = (
            texts.offsets[rows] + field.to_numpy()
            for field in spans.flatten().flatten()
        )
        ends = np.maximum.accumulate(ends)
        first_idx, n_merged = find_runs(changes(rows) | (starts > np.roll(ends, 1)))
        rows, starts, ends = (
            rows[first_idx],
            starts[first_idx],
            ends[first_idx + n_merged - 1],
        )

        kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.values)])
        kept_bytes = np.concatenate(
            [texts.values[start:end] for start, end in kept_ranges]
        )
        list_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        text_starts = texts.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": _build_span_lists(
                    list_offsets, starts - text_starts, ends - text_starts
                ),
                "kept": Ragged(
                    kept_bytes,
                    texts.offsets - sizes_to_offsets(ends - starts)[list_offsets],
                ).to_arrow(),
            }
        )


def _build_span_lists(
    list_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(list_offsets, spans)
