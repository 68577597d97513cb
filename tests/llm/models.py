"""Brute-force reference implementations of the exact operators."""

import re
from collections import Counter, defaultdict


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(b" ".join(tokens[i : i + width]) for i in starts)


def similar_documents(
    texts: dict[int, str | None], width: int, percent: int
) -> dict[int, tuple]:
    """Return the shingle count, connected component ID and neighbor count per document ID."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    neighbors = defaultdict(list)
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            if (
                left_id < right_id
                and left
                and 100 * len(left & right) >= percent * len(left | right)
            ):
                neighbors[left_id].append(right_id)
                neighbors[right_id].append(left_id)
    components = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return {
        key: (len(shingle_sets[key]), components[key], len(neighbors[key]))
        for key in shingle_sets
    }


def remove_duplicate_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    """Return the removed spans and remaining bytes per document ID."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[i : i + width] = b"\1" * width
        seen_windows.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
    return results


def text_figures(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }
