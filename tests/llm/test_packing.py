import bisect
import os
import random
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rillworks.llm.packing import assemble_sequences, pack_best_fit
from rillworks.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_pieces
from tests.llm.corpora import make_edge_case_rows
from tests.support.feeding import collect_sorted_rows


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_tokenization(documents, file, by_word):
    edge_case_text = (
        "It's ΟΔΟΣ e ́ a\xa0b\x1cc d  <|endoftext|>x 12.5😀\r\n'll a.b,.c.'s ."
    )
    rows = [*make_edge_case_rows(), (9, edge_case_text)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = np.array(token_ids[start : start + 64], TOKEN_ID_DTYPE)
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    pieces_df = tokenize_into_pieces(
        documents(rows), get_tokenizer_path(file), 64, 7, by_word
    )
    assert sorted(collect_sorted_rows(pieces_df), key=repr) == sorted(
        expected, key=repr
    )


def test_per_word_mode_rejects_whitespace_preserving_tokenizer(odd_documents):
    pieces_df = tokenize_into_pieces(
        odd_documents, get_tokenizer_path("byte_bpe_50k.json"), 64, 0, True
    )
    with pytest.raises(PythonException, match="each word by itself"):
        pieces_df.collect()


def test_packing_is_contiguous_and_close_to_sequential_best_fit(spark):
    rng = random.Random(0)
    lengths = [min(200, 1 + int(rng.lognormvariate(3.5, 1))) for _ in range(1_000)] + [
        70
    ] * 500
    pieces_df = spark.createDataFrame(enumerate(lengths), "piece_no long, length long")
    packed_rows = collect_sorted_rows(
        pack_best_fit(pieces_df, 200), "sequence_id", "offset", "length", "piece_no"
    )

    assert sorted(row[3] for row in packed_rows) == [*range(len(lengths))]
    sequences = [list(rows) for _, rows in groupby(packed_rows, lambda row: row[0])]
    for rows in sequences:
        *offsets, end = accumulate((row[2] for row in rows), initial=0)
        assert [row[1] for row in rows] == offsets and end <= 200
    assert len(sequences) <= 1.02 * best_fit_decreasing(lengths, 200)


def test_handles_edge_case_pieces_and_empty_input(spark):
    rows = [(1, 2, b"aa", "x"), (1, 2, b"aa", "x"), (None, 4, b"bbbb", None)]
    rows += [(2, None, b"", "x"), (3, 0, b"", "x"), (4, 5, b"ccccc", "x")]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, length int, ids binary, offset string"
    )
    packed_df = pack_best_fit(pieces_df, 4)
    assert collect_sorted_rows(packed_df.where("sequence_id IS NULL"), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df), "ids", "doc_ids", "offsets"
    )
    assert sequences == [(b"aaaa", [1, 1], [0, 2]), (b"bbbb", [None], [0])]
    assert pack_best_fit(pieces_df.limit(0), 4).collect() == []
