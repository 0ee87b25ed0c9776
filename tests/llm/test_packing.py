import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.packing import (
    Piece,
    pack_best_fit,
    split_document,
    pack_documents,
    explode_pieces,
)
from tests.llm.support import (
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def packed_lengths(sizes, capacity, open_bins):
    pieces = (Piece(0, 0, 0, np.zeros(size)) for size in sizes)
    return [
        [len(piece.ids) for piece in contents]
        for contents in pack_best_fit(pieces, capacity, open_bins)
    ]


def test_best_fit_selects_tightest_bin_and_closes_fullest_first():
    assert packed_lengths([5, 7, 2, 6, 4, 10, 1], capacity=10, open_bins=2) == [
        [7, 2],
        [6, 4],
        [10],
        [5, 1],
    ]


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_packing_matches_linear_search(open_bins):
    sizes = random.Random(open_bins).choices(range(1, 101), k=2000)
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= 100), default=0)
        if load:
            open_loads.remove(load)
        if load + size == 100:
            closed_loads.append(100)
            continue
        if len(open_loads) == open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        open_loads.append(load + size)
    assert [
        sum(contents) for contents in packed_lengths(sizes, 100, open_bins)
    ] == closed_loads + sorted(open_loads, reverse=True)


@pytest.mark.parametrize(
    ("size", "lengths"),
    [(1, [1]), (8, [8]), (9, [1, 8]), (16, [8, 8]), (19, [3, 8, 8])],
)
def test_splits_only_documents_exceeding_capacity(size, lengths):
    assert [
        len(piece.ids) for piece in split_document(1, np.arange(size), 8)
    ] == lengths


def test_sample_packing_is_complete_contiguous_and_near_optimal(
    spark, larger_sample, plain_ids
):
    docs = spark.read.parquet(f"{larger_sample}/documents.parquet").collect()
    ids_by_doc = {row.doc_id: [*plain_ids(row.text), 2] for row in docs}
    pieces = queries.packed_pieces(spark, larger_sample).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_lengths[piece.doc_id],
            zlib.crc32(expected_ids),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and len(
        sequence_lengths
    ) <= 1.03 * math.ceil(sum(doc_lengths.values()) / 1024)


def test_handles_nulls_long_texts_duplicates_and_column_collisions(
    spark, vocabulary, plain_ids
):
    long_text = generate_text(1, 100_000)
    rows = [
        (*row, None, None)
        for row in [
            (None, "a b"),
            (1, None),
            (2, ""),
            (3, "twice"),
            (3, "twice"),
            (4, long_text),
        ]
    ]
    sequences_df = pack_documents(
        with_clashing_columns(table(spark, rows)), vocabulary, capacity=64
    )
    ids_by_doc = defaultdict(list)
    for piece in explode_pieces(sequences_df).orderBy("piece").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    expected = {doc_id: [*plain_ids(text), 2] for doc_id, text, _, _ in rows}
    assert ids_by_doc == expected | {3: expected[3] * 2}


def test_duplicate_documents_rarely_share_a_sequence(spark, vocabulary):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), "en", "web")
        for doc_id in range(400)
    ]
    sequences = pack_documents(table(spark, rows * 2).coalesce(1), vocabulary).collect()
    sequence_doc_ids = [
        [piece.doc_id for piece in sequence.pieces] for sequence in sequences
    ]
    assert sorted(doc_id for ids in sequence_doc_ids for doc_id in ids) == sorted(
        [*range(400)] * 2
    )
    assert sum(len(ids) - len(set(ids)) for ids in sequence_doc_ids) <= 4


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary).collect() == []
