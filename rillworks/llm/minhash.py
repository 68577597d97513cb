"""MinHash fingerprints and near-duplicate detection with locality-sensitive hashing (LSH)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.columns import let, total, with_fields
from rillworks.llm.components import connected_components
from rillworks.llm.kernels.ragged import Ragged, to_contiguous, iter_slices
from rillworks.llm.kernels.set_trie import meets_jaccard_threshold
from rillworks.llm.kernels.words import mix, compute_set_digests, shingle_sets
from rillworks.llm.meetings import (
    BLOCK_SHINGLES,
    assign_buckets,
    compare_within_buckets,
    merge_labels,
)
from rillworks.llm.staging import Staging, materialize_result

PERMUTATIONS = 128

# Each MinHash value is truncated to 16 bits, giving a collision probability of 1 in 65,536.
_MINHASH_DTYPE = np.dtype("<u2")

# Broadcast up to this many candidate ids (8 bytes each) to avoid shuffling the corpus.
_MAX_BROADCAST_IDS = 2_000_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add `fingerprint` (binary), `n_shingles` and `digest` (a hash of the shingle set).

    Each text is converted to a set of `shingle_words`-word shingles, with ASCII letters lowercased;
    a shorter text yields one shingle. The fingerprint holds the minimum of each of 128 fixed
    universal hash functions over that set, so it depends only on the text.

    Null and blank texts share one fingerprint and have a null digest. Long texts are not truncated.
    All rows are preserved, including duplicates and rows with null ids. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """

    @F.arrow_udf("fingerprint binary, n_shingles long, digest binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        batches = (shingle_sets(batch, shingle_words) for batch in iter_slices(texts))
        return pa.concat_arrays([_compute_signatures(sets) for sets in batches])

    return with_fields(docs, fingerprint_udf("text"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""
    value_bytes = F.lit(_MINHASH_DTYPE.itemsize)
    positions = F.sequence(
        F.lit(1), F.lit(PERMUTATIONS * _MINHASH_DTYPE.itemsize), value_bytes
    )

    def unpack(fingerprint: Column) -> Column:
        return F.transform(
            positions, lambda pos: F.substring(fingerprint, pos, value_bytes)
        )

    matches = F.zip_with(
        let(left, unpack), let(right, unpack), lambda a, b: (a == b).cast("int")
    )
    return total(matches) / PERMUTATIONS


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    band_rows: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row of `docs`.

    Texts whose fingerprints match in an LSH band of `band_rows` values are candidate pairs. A pair
    becomes an edge if its exact Jaccard similarity is at least `percent` (inclusive). With the
    defaults, the false negative rate is 1 in 20,000 at exactly 80% similarity, and lower above
    that. `component_id` is the smallest id in the document's connected component.

    Null and blank texts have no edges. Rows with null ids have no edges and a null component.
    Duplicate rows are preserved, and rows with the same id share a component. Other columns are
    ignored. Empty input produces empty output. `block_shingles` limits the work per task and does
    not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Staging(docs.sparkSession, "minhash") as staging:
        fingerprints = staging.table(
            with_fingerprints(texts, shingle_words).drop("text")
        )
        valid_docs = fingerprints.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        unique_sets = staging.table(
            valid_docs.groupBy("digest").agg(
                F.min("doc_id").alias("set_id"),
                F.first("fingerprint").alias("fingerprint"),
            )
        )
        bands = unique_sets.select(
            "digest", "set_id", F.explode(_band_keys(band_rows)).alias("key")
        )
        buckets = assign_buckets(staging, bands)

        candidate_ids = staging.table(
            unique_sets.join(buckets, "digest", "left_semi").drop("fingerprint")
        )
        candidates = staging.table(
            _recompute_shingles(candidate_ids, texts, shingle_words)
        )
        verify = partial(_verify_candidates, percent)
        schema = "doc_id long, other_id long"
        edges = compare_within_buckets(
            staging, buckets, candidates, verify, schema, block_shingles
        )

        exact_edges = valid_docs.join(unique_sets, "digest").select("doc_id", "set_id")
        clustered = fingerprints.join(
            connected_components(staging, edges.union(exact_edges)), "doc_id", "left"
        )
        component = F.coalesce("component_id", "doc_id").alias("component_id")
        return materialize_result(
            clustered.select("doc_id", "fingerprint", component), "near-duplicates"
        )


def _compute_signatures(sets: Ragged) -> pa.Array:
    """Compute MinHash signatures using `(a * x + b) mod 2**64 div 2**32` on 32-bit shingles `x`."""
    multipliers, increments = mix(
        np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)
    ).reshape(2, -1)
    shingles = sets.values >> 32
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.offsets[non_empty]
    hashed = np.empty_like(shingles)
    min_hashes = np.empty((PERMUTATIONS, len(non_empty)), np.uint64)
    for multiplier, increment, out_row in zip(multipliers, increments, min_hashes):
        np.multiply(shingles, multiplier, out=hashed)
        hashed += increment
        np.minimum.reduceat(hashed, starts, out=out_row)

    values = np.zeros((len(sets), PERMUTATIONS), _MINHASH_DTYPE)
    values[non_empty] = (min_hashes >> 32).astype(_MINHASH_DTYPE).T
    fingerprints = Ragged(
        values.ravel(), np.arange(len(sets) + 1) * PERMUTATIONS
    ).to_arrow()
    fields = [fingerprints, sets.sizes, compute_set_digests(sets, sets.sizes)]
    return pa.StructArray.from_arrays(fields, ["fingerprint", "n_shingles", "digest"])


def _band_keys(band_rows: int) -> Column:
    n_bytes = band_rows * _MINHASH_DTYPE.itemsize
    bands = range(PERMUTATIONS // band_rows)
    return F.array(
        *(
            F.xxhash64(F.lit(i), F.substring("fingerprint", i * n_bytes + 1, n_bytes))
            for i in bands
        )
    )


def _recompute_shingles(
    candidate_ids: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for the candidates only, which is cheaper than storing every set."""

    @F.arrow_udf("shingles binary, n_shingles long, digest binary")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        fields = [sets.to_arrow(), sets.sizes, compute_set_digests(sets, sets.sizes)]
        return pa.StructArray.from_arrays(fields, ["shingles", "n_shingles", "digest"])

    ids = candidate_ids.select("set_id")
    if ids.count() <= _MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    candidate_texts = texts.withColumnRenamed("doc_id", "set_id").join(
        ids, "set_id", "left_semi"
    )
    return with_fields(candidate_texts, shingle_udf("text")).drop("text")


def _verify_candidates(
    percent: int, rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Check exact Jaccard similarity for sets sharing a band, skipping already connected pairs."""
    sets = Ragged.from_arrow(rows["shingles"], np.uint64)
    keys = to_contiguous(rows["keys"])
    bands = Ragged(keys.values.to_numpy(), keys.offsets.to_numpy().astype(np.int64))
    right_bands = bands.take(right)
    right_indices = right[right_bands.rows]

    ids, sizes = rows["set_id"].to_numpy(), sets.sizes
    labels = ids.copy()
    for row in left:
        candidates = np.unique(right_indices[np.isin(right_bands.values, bands[row])])
        needs_check = (labels[candidates] != labels[row]) & (
            (candidates > row) | (left is not right)
        )
        max_overlaps = np.minimum(sizes[candidates], sizes[row])
        candidates = candidates[
            needs_check
            & meets_jaccard_threshold(
                max_overlaps, sizes[candidates], sizes[row], percent
            )
        ]
        if len(candidates):
            left_set = sets[row]
            right_sets = sets.take(candidates)
            is_shared = (
                left_set.take(np.searchsorted(left_set, right_sets.values), mode="clip")
                == right_sets.values
            )
            overlaps = right_sets.where(is_shared).sizes
            merge_labels(
                labels,
                row,
                candidates[
                    meets_jaccard_threshold(
                        overlaps, sizes[candidates], sizes[row], percent
                    )
                ],
            )
    return pa.table({"doc_id": ids, "other_id": labels}).filter(labels != ids)
