"""A prefix tree of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator

import numpy as np

from rillworks.llm.kernels.ragged import Ragged

# Probes are batched so that the token-by-probe membership matrix has at most this many cells.
_TABLE_CELLS = 2**25


class _Node:
    """A trie node holding the tokens of its incoming edge and pruning bounds for its subtree."""

    def __init__(self, tokens: np.ndarray, min_set_size: int, max_suffix_len: int):
        self.tokens = tokens
        self.smallest_set = min_set_size
        self.longest_rest = max_suffix_len
        self.children: dict[int, _Node] = {}
        self.ending: list[int] = []

    def split(self, prefix_len: int) -> "_Node":
        """Move the first `prefix_len` tokens of the edge to a new parent node and return it."""
        prefix, self.tokens = self.tokens[:prefix_len], self.tokens[prefix_len:]
        parent = _Node(prefix, self.smallest_set, self.longest_rest + len(self.tokens))
        parent.children[self.tokens[0]] = self
        return parent


class SetTrie:
    """A compressed trie of sets sorted in one global token order. Common prefixes share a path.

    `sizes` may exceed the listed token counts, since tokens unique to one set can be omitted.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray):
        self._vocabulary, token_ids = np.unique(sets.values, return_inverse=True)
        self._sizes = sizes
        self._root = _Node(token_ids[:0], 0, 0)
        for index, tokens in enumerate(sets.with_values(token_ids)):
            self._insert(index, tokens, sizes[index])

    def _insert(self, index: int, suffix: np.ndarray, size: int) -> None:
        node = self._root
        while len(suffix):
            child = node.children.setdefault(suffix[0], _Node(suffix, size, 0))
            min_len = min(len(suffix), len(child.tokens))
            mismatches = np.flatnonzero(suffix[:min_len] != child.tokens[:min_len])
            prefix_len = mismatches[0] if len(mismatches) else min_len
            if prefix_len < len(child.tokens):
                child = node.children[suffix[0]] = child.split(prefix_len)
            node, suffix = child, suffix[prefix_len:]
            node.smallest_set = min(node.smallest_set, size)
            node.longest_rest = max(node.longest_rest, len(suffix))
        node.ending.append(index)

    def similar(
        self,
        probes: Ragged,
        sizes: np.ndarray,
        percent: int,
        allowed_first_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(set index, probe indices)` where Jaccard similarity is at least `percent`.

        A pair is only included if its first common token is in `allowed_first_tokens`.
        """
        vocab_size = len(self._vocabulary)
        token_ids = np.searchsorted(self._vocabulary, probes.values).clip(
            max=vocab_size - 1
        )
        encoded = probes.with_values(token_ids).where(
            self._vocabulary[token_ids] == probes.values
        )
        is_allowed_first = np.isin(self._vocabulary, allowed_first_tokens)
        batch_size = max(1, _TABLE_CELLS // vocab_size)
        for start in range(0, len(encoded), batch_size):
            batch = np.arange(start, min(start + batch_size, len(encoded)))
            for index, matches in self._walk(
                encoded.take(batch), sizes[batch], percent, is_allowed_first
            ):
                yield index, matches + start

    def _walk(
        self,
        probes: Ragged,
        sizes: np.ndarray,
        percent: int,
        is_allowed_first: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Accumulate probe overlaps depth-first, evaluating each edge once for its subtree."""
        vocab_size = len(is_allowed_first)
        rows = probes.rows
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[probes.values, rows] = True
        flat_indices = rows * vocab_size + probes.values

        probe_ids = np.arange(len(probes))
        stack = [
            (child, probe_ids, np.zeros_like(probe_ids))
            for child in self._root.children.values()
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            hits = membership[node.tokens]
            overlap = parent_overlap + hits.sum(axis=0, dtype=np.int32)[active]

            # Prune probes that would miss the threshold even if the shorter suffix fully matched.
            suffix_starts = np.searchsorted(
                flat_indices, active * vocab_size + node.tokens[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                probes.offsets[active + 1] - suffix_starts, node.longest_rest
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap, sizes[active], node.smallest_set, percent
            )

            newly_matched = np.flatnonzero(
                is_candidate & (parent_overlap == 0) & (overlap > 0)
            )
            is_candidate[newly_matched] = is_allowed_first[
                node.tokens[hits[:, active[newly_matched]].argmax(axis=0)]
            ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                stack.extend(
                    (child, active, overlap) for child in node.children.values()
                )
                for index in node.ending:
                    yield index, active[
                        meets_jaccard_threshold(
                            overlap, sizes[active], self._sizes[index], percent
                        )
                    ]


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Return whether `overlap` is at least `percent` of the union, using integer arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)
