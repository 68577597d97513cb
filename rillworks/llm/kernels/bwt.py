"""Find identical byte windows in a text by merging the Burrows-Wheeler transforms of its shards.

The merge follows Holt and McMillan (2014), with longest common prefix (LCP) lengths computed as in
Egidi and Manzini (2017).
"""

import numpy as np

from rillworks.llm.kernels.ragged import changes, sizes_to_offsets

# A few shards of this size can be merged within the CPU cache. Their positions must fit in 16 bits.
SHARD_BYTES = 2**13


def sort_rotations(shard: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of a shard's rotations, sorted by at least the first `depth` bytes.

    Each sort key packs six bytes (or, in later passes, three ranks from the previous pass),
    followed by the start position.
    """
    starts = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64)
    bits = 8
    prefix_length = 1
    while True:
        keys = starts.copy()
        for part in range(48 // bits):
            keys |= np.roll(ranks, -part * prefix_length) << (64 - bits * (part + 1))
        keys.sort()
        order = (keys & 0xFFFF).astype(np.int64)
        bits, prefix_length = 16, prefix_length * (48 // bits)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(changes(keys >> 16)) - 1


def merge_transforms(
    transforms: list[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard id of each row of the merged transform and its LCP with the previous row.

    Both are based on the first `depth` bytes, and only the transforms are read. Each pass gathers
    their bytes in the current interleave order and stable-sorts the rows by that byte, which orders
    the rotations by one more leading byte. Adjacent rows stop matching when they come from
    different intervals or have different sort bytes.
    """
    symbols = np.concatenate(transforms)
    shard_ids = np.arange(len(transforms), dtype=np.min_scalar_type(len(transforms)))
    shard_by_row = np.repeat(shard_ids, [len(transform) for transform in transforms])
    symbol_starts = sizes_to_offsets(np.bincount(symbols))[:-1]

    # The interleave holds row indices, not just shard ids, and follows each shard's last-to-first mapping.
    interleave = np.arange(len(symbols))
    last_to_first = np.empty_like(interleave)
    last_to_first[np.lexsort((symbols, shard_by_row))] = interleave

    intervals = np.zeros(len(symbols), np.int32)
    lcp = np.full(len(symbols), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(_gather(symbols, interleave), kind="stable")
        interleave = _gather(_gather(last_to_first, interleave), order)
        is_interval_start = changes(_gather(intervals, order))
        is_interval_start[symbol_starts] = True
        lcp -= is_interval_start.view(np.uint8)
        np.cumsum(is_interval_start, dtype=np.int32, out=intervals)
    return shard_by_row[interleave], lcp


def _gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    # All indices are in range, and "wrap" is twice as fast as the bounds-checking mode.
    return values.take(places, mode="wrap")


def min_owner_per_window(
    text: np.ndarray, owners: np.ndarray, width: int
) -> np.ndarray:
    """Return, for each position, the minimum owner over all occurrences of its `width`-byte window.

    `owners` must hold the maximum int64 value at positions where no window starts.
    """
    if not len(text):
        return owners
    stride = SHARD_BYTES - width + 1
    transforms, positions = [], []
    for start in range(0, len(text), stride):
        shard = text[start : start + SHARD_BYTES]
        order = sort_rotations(shard, width)
        transforms.append(shard[order - 1])
        # Shards overlap; a window that starts in the overlap belongs to the next shard.
        positions.append(np.where(order < stride, start + order, len(text)))

    interleave, lcp = merge_transforms(transforms, width)
    suffix_array = np.empty(len(interleave), np.int64)
    suffix_array[np.argsort(interleave, kind="stable")] = np.concatenate(positions)

    min_owners = np.append(owners, np.iinfo(np.int64).max)
    is_interval_start = lcp < width
    min_by_interval = np.minimum.reduceat(
        min_owners[suffix_array], np.flatnonzero(is_interval_start)
    )
    min_owners[suffix_array] = min_by_interval[np.cumsum(is_interval_start) - 1]
    return min_owners[:-1]
