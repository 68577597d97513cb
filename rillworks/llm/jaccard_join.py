"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency, which orders all shingles from rare to common.
2. Bucket sets by their first few shingles in that order, since similar sets must share one of
   them (prefix filtering).
3. Within each bucket, index the sets in a prefix tree and probe it for similar sets. A pair is
   counted only at its first common shingle, and therefore exactly once.
4. Emit only a spanning forest and link counts from each bucket, never the pairs.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillworks.llm.census import measure_corpus_bytes, with_corpus_counts
from rillworks.llm.components import connected_components
from rillworks.llm.kernels.ragged import Ragged, to_contiguous
from rillworks.llm.kernels.set_trie import SetTrie, meets_jaccard_threshold
from rillworks.llm.kernels.words import compute_set_digests, shingle_sets
from rillworks.llm.meetings import (
    BLOCK_SHINGLES,
    assign_buckets,
    compare_within_buckets,
    merge_labels,
)
from rillworks.llm.staging import Staging, materialize_result

_ORDERED_SETS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>"
)
_MATCHES_SCHEMA = "digest binary, set_id long, other_id long, n_links long"


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, n_links` for every row of `docs`.

    Each text is ASCII-lowercased and represented as its set of shingles of `shingle_words` words;
    a shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least
    `percent` percent, inclusive. `n_links` is the number of other rows linked to a row, and
    `component_id` is the smallest id in its connected component. Shingles are compared by hash.

    A null or blank text has an empty set and no links; long texts are not truncated. A row with a
    null id has no links and a null component. Duplicate rows are linked to each other, and rows
    that share an id share a component. Other columns are ignored, and empty input gives empty
    output. `block_shingles` bounds the work per task and does not change the result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    find_shingles = partial(_find_shingles, shingle_words)
    order_sets = partial(_order_sets, percent)
    with Staging(docs.sparkSession, "jaccard-join") as staging:
        ordered = with_corpus_counts(
            texts,
            measure_corpus_bytes(texts),
            find_shingles,
            order_sets,
            _ORDERED_SETS_SCHEMA,
        )
        doc_sets = staging.table(ordered)
        distinct_sets = staging.table(_deduplicate_sets(doc_sets, percent))
        postings = distinct_sets.select(
            "digest", "set_id", F.explode("prefix").alias("key")
        )
        bucket_assignments = assign_buckets(staging, postings)
        search = partial(_search_similar_sets, percent)
        matches = staging.table(
            compare_within_buckets(
                staging,
                bucket_assignments,
                distinct_sets.drop("prefix"),
                search,
                _MATCHES_SCHEMA,
                block_shingles,
            )
        )

        count_columns = "digest", "set_id", "n_links"
        link_counts = matches.select(*count_columns).unionByName(
            distinct_sets.select(*count_columns).where("n_links > 0")
        )
        links_by_set = link_counts.groupBy("digest", "set_id").agg(
            F.sum("n_links").alias("n_links")
        )
        linkable = doc_sets.where("digest IS NOT NULL")
        linkable = linkable.join(staging.table(links_by_set), "digest", "left")
        edges = linkable.select("doc_id", "set_id").union(
            matches.select("set_id", "other_id")
        )
        components = connected_components(staging, edges.toDF("doc_id", "other_id"))

        all_docs = linkable.unionByName(
            doc_sets.where("digest IS NULL"), allowMissingColumns=True
        )
        doc_components = all_docs.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize_result(doc_components, "similar-documents")


def keep_representatives(docs: DataFrame, doc_components: DataFrame) -> DataFrame:
    """Deduplicate to the row with the smallest id in each component, preserving all columns.

    Ties on id go to the text that sorts first. All rows with a null id are kept.
    """
    duplicate_ids = doc_components.where("component_id < doc_id").select("doc_id")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    candidates = rows.where("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    representatives = candidates.withColumn("rank", rank).where("rank = 1")
    return representatives.select("row.*").union(docs.where("doc_id IS NULL"))


class _Shingles(NamedTuple):
    sets: Ragged
    keys: np.ndarray
    marks: np.ndarray


def _find_shingles(width: int, chunk: pa.Table) -> _Shingles:
    sets = shingle_sets(chunk["text"], width)
    return _Shingles(sets, sets.values, np.empty(0, np.uint32))


def _order_sets(
    percent: int,
    chunk: pa.Table,
    found: _Shingles,
    counts: np.ndarray,
    marks: np.ndarray,
) -> pa.Table:
    """Sort each set's shingles from rare to common, dropping those unique to that set.

    A set with too few shared shingles to reach the threshold is emptied. Each hash is shifted to
    hold the scaled logarithm of its count in the top byte, so numeric order is the global order.
    """
    sizes, is_shared = found.sets.sizes, counts > 1
    min_overlap = -(-percent * sizes // 100)
    slack = found.sets.where(is_shared).sizes - min_overlap
    is_linkable = (slack >= 0) & (sizes > 0) & chunk["doc_id"].is_valid().to_numpy()

    keep_mask = is_shared & np.repeat(is_linkable, sizes)
    shared = found.sets.where(keep_mask)
    log_frequency = (7 * np.log2(counts[keep_mask])).astype(np.uint64)
    shared = shared.with_values(log_frequency << 56 | shared.values >> 8).sorted()
    prefix = Ragged.cut_from(
        shared.values, shared.offsets[:-1], (slack + 1) * is_linkable
    )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": compute_set_digests(shared, sizes),
            "shared": shared.to_arrow(),
            "prefix": pa.ListArray.from_arrays(
                prefix.offsets, prefix.values.view(np.int64)
            ),
        }
    )


def _deduplicate_sets(doc_sets: DataFrame, percent: int) -> DataFrame:
    """Collapse equal-sized sets that differ only in their unshared shingles into one row.

    Such sets have the same similarity to every other set. `n_links` is the number of links each
    member has within its group.
    """
    groups = doc_sets.where("digest IS NOT NULL").groupBy("digest", "n_shingles")
    distinct_sets = groups.agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("n_rows"),
        *(F.first(name).alias(name) for name in ("shared", "prefix")),
    )
    size = F.col("n_shingles")
    is_similar = meets_jaccard_threshold(
        F.expr("length(shared) div 8"), size, size, percent
    )
    return distinct_sets.withColumn(
        "n_links", F.when(is_similar, F.col("n_rows") - 1).otherwise(0)
    )


def _search_similar_sets(
    percent: int, rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Index the left sets in a prefix tree and probe it with the right sets."""
    shared = Ragged.from_arrow(rows["shared"], np.uint64)
    sizes, weights, ids = (
        rows[name].to_numpy() for name in ("n_shingles", "n_rows", "set_id")
    )
    labels = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    if len(left) and len(right):
        prefix_keys = to_contiguous(rows["keys"]).flatten().to_numpy().view(np.uint64)
        trie = SetTrie(shared.take(left), sizes[left])
        for left_index, probes in trie.similar(
            shared.take(right), sizes[right], percent, prefix_keys
        ):
            row = left[left_index]
            matched_rows = right[
                probes[probes < left_index] if left is right else probes
            ]
            n_links[row] += weights[matched_rows].sum()
            n_links[matched_rows] += weights[row]
            merge_labels(labels, row, matched_rows)
    matches = {
        "digest": rows["digest"],
        "set_id": ids,
        "other_id": labels,
        "n_links": n_links,
    }
    return pa.table(matches).filter(n_links > 0)
