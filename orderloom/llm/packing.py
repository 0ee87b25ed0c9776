"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Based on Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (Algorithmica, 2001).
Every task keeps a fixed number of sequences open. A piece goes into the one with the tightest fit, and if none has
room, the fullest is closed and a new one is opened. Documents are encoded and packed within their input partition, so
there is no shuffle and a task holds only its open sequences, regardless of corpus size or skew.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    positions_in_runs,
    find_runs,
)
from orderloom.llm.tasks import map_batches, split_text_batches, sanitize_text
from orderloom.llm.tokenizer import EOS_TOKEN_ID, Vocabulary

SEQUENCE_LENGTH = 1024
MAX_OPEN_BINS = 512
ID_BYTES = 4

_IDS_PER_BATCH = 1 << 20
_SEQUENCE_SCHEMA = "pieces array<struct<doc_id long, piece int, start long, length long, offset long>>, token_ids binary"


class Piece(NamedTuple):
    """A chunk of a document, with its index `number` and its token offset `start` within that document."""

    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Pack pieces of at most `capacity` tokens in arrival order, yielding each bin when it closes."""
    bins_by_free_space: dict[int, list[list[Piece]]] = defaultdict(list)
    # Bit f is set while some open bin has room for exactly f more tokens.
    free_space_mask = 0
    open_count = 0

    def pop_best_fit(min_free_space: int) -> tuple[list[Piece], int]:
        nonlocal free_space_mask, open_count
        candidate_mask = free_space_mask >> min_free_space
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        bin_pieces = bins_by_free_space[free_space].pop()
        if not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        open_count -= 1
        return bin_pieces, free_space

    for piece in pieces:
        size = len(piece.ids)
        bin_pieces, free_space = (
            pop_best_fit(size) if free_space_mask >> size else ([], capacity)
        )
        bin_pieces.append(piece)
        if free_space == size:
            yield bin_pieces
            continue
        if open_count == open_bins:
            yield pop_best_fit(0)[0]
        bins_by_free_space[free_space - size].append(bin_pieces)
        free_space_mask |= 1 << (free_space - size)
        open_count += 1
    while open_count:
        yield pop_best_fit(0)[0]


def split_document(
    doc_id: int | None, token_ids: np.ndarray, capacity: int
) -> Iterator[Piece]:
    """Split a document into pieces of `capacity` tokens; the first may be shorter. A document that fits stays whole."""
    ends = range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
    for piece_number, (start, end) in enumerate(pairwise([0, *ends])):
        yield Piece(doc_id, piece_number, start, token_ids[start:end].astype("<u4"))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the results into sequences of at most `capacity` tokens.

    Returns one row per sequence: a unique `sequence_id`, its `token_ids` as little-endian unsigned 32-bit integers
    without padding, and its `pieces` in order. Each piece has its `doc_id`, its index `piece` and its `start` in
    that document, its `length`, and its `offset` in the sequence.

    A null or empty text encodes to just `end_id`. Duplicate rows are all packed, interleaved with other documents so
    that they rarely share a sequence. A null `doc_id` stays null. Ties between equally full bins go to the most
    recently used. Other columns are ignored. Empty input returns no sequences. Each input partition is packed
    independently and leaves a few sequences underfilled, so it should hold a few thousand documents.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    # Sort so that a retried task produces the same sequences and ids regardless of input row order.
    sorted_docs = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text()
    ).sortWithinPartitions("doc_id", "text")
    sequences = map_batches(
        sorted_docs,
        partial(_pack_batches, vocabulary, capacity, open_bins, end_id),
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "pieces", "token_ids"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position in the sequence and its own `token_ids`."""
    token_ids = F.col("token_ids").substr(
        F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "sequence_id",
        "offset",
        token_ids.alias("token_ids"),
    )


def _pack_batches(
    vocabulary: Vocabulary,
    capacity: int,
    open_bins: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_pieces() -> Iterator[Piece]:
        eos = np.array([end_id], np.uint32)
        for batch in split_text_batches(batches):
            encoded = vocabulary.encode(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            for row in _interleave_duplicates(batch["doc_id"]):
                yield from split_document(
                    doc_ids[row], np.concatenate([encoded[row], eos]), capacity
                )

    bins = pack_best_fit(iter_pieces(), capacity, open_bins)
    while bin_batch := list(islice(bins, max(1, _IDS_PER_BATCH // capacity))):
        yield _bins_to_record_batch(bin_batch)


def _interleave_duplicates(doc_ids: pa.Array) -> list[int]:
    """Return indices into the sorted `doc_ids`: the first occurrence of each id, then the second, and so on.

    Adjacent duplicates would often share a sequence, letting a model copy one from the other.
    """
    _, run_lengths = find_runs(
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        doc_ids.fill_null(0).to_numpy(),
    )
    return np.argsort(positions_in_runs(run_lengths), kind="stable").tolist()


def _bins_to_record_batch(bins: list[list[Piece]]) -> pa.RecordBatch:
    doc_ids, piece_numbers, starts, token_ids = zip(
        *(piece for bin_pieces in bins for piece in bin_pieces)
    )
    piece_lengths = np.array([len(ids) for ids in token_ids])
    piece_counts = np.array([len(bin_pieces) for bin_pieces in bins])
    token_offsets = lengths_to_offsets(piece_lengths)
    bin_offsets = lengths_to_offsets(piece_counts)
    piece_columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "piece": pa.array(piece_numbers, pa.int32()),
        "start": pa.array(starts, pa.int64()),
        "length": piece_lengths,
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[bin_offsets[:-1]], piece_counts),
    }
    sequence_tokens = RaggedArray(np.concatenate(token_ids), token_offsets[bin_offsets])
    return pa.record_batch(
        {
            "pieces": pa.ListArray.from_arrays(
                bin_offsets.astype(np.int32),
                pa.record_batch(piece_columns).to_struct_array(),
            ),
            "token_ids": pa.array(
                [sequence_tokens[row].tobytes() for row in range(len(bins))],
                pa.binary(),
            ),
        }
    )
