"""Generators for synthetic text and edge-case document rows."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = {
    "north": "sk yr th orn ald vik en hel gr und".split(),
    "south": "la mo ri ta ne zi bu ca po se".split(),
    "east": "ка ло ми ну ре до вы же ти ба".split(),
}


def prose(seed: int, n_words: int = 60, language: str = "north") -> str:
    """Generate synthetic text with ten words per sentence and two sentences per line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES[language], k=3)) for _ in range(n_words)]
    sentences = [" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10)]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Replace `n_edits` random words with tokens that may repeat across edits."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_duplicate_texts() -> dict[int, str | None]:
    """Return clustered and chained near-duplicates, exact duplicates, short and unrelated texts."""
    cluster = [
        replace_random_words(prose(0, 120), seed, seed % 4) for seed in range(60)
    ]
    chain = [" ".join(prose(1, 400).split()[i : i + 100]) for i in range(0, 160, 4)]
    numbered = [
        f"{prose(2, size)} no{n}" for size in (8, 100) for n in range(size, size + 4)
    ]
    short = [
        None,
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "a  B",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "ab " * 300,
    ]
    texts = [*cluster, *chain, *numbered, *short, *short, *map(prose, range(3, 20))]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank or very long text, and duplicate rows/IDs."""
    return [
        (1, prose(1), "north", "a", 1),
        (1, prose(1), "north", "a", 1),
        (2, prose(1), "north", "b", None),
        (3, None, "north", "a", 0),
        (4, "", None, None, 0),
        (5, " \n\t", "south", "b", 3),
        (6, prose(6, 30_000, "south"), "south", None, 0),
        (7, prose(7), None, "a", 0),
        (7, prose(8, 60, "south"), "south", "b", 0),
        (None, prose(1), "north", "a", 0),
        (None, None, None, None, None),
    ]
