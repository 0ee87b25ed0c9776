"""Word counts and n-gram hashing. A word is a run of characters other than ASCII whitespace (0x09-0x0D and 0x20)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Base of the polynomial hash that combines the words of an n-gram. Any odd number with well-mixed bits works.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Count the words in `text`. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def hash_string_lists(lists: pa.ListArray, mask: pa.BooleanArray) -> RaggedArray:
    """Return 64-bit hashes of the strings selected by `mask` in each list. Each distinct string is hashed once."""
    dict_encoded = lists.flatten().dictionary_encode()
    distinct_strings = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_strings),
        np.uint64,
        len(distinct_strings),
    )
    hashed_lists = RaggedArray(
        hashes[dict_encoded.indices.to_numpy()],
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )
    return hashed_lists.where(mask.to_numpy(zero_copy_only=False))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of the words in each text, preserving word order."""
    word_lists = pc.ascii_split_whitespace(texts)
    return hash_string_lists(word_lists, pc.not_equal(word_lists.flatten(), ""))


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return a 64-bit hash of every word n-gram. A non-empty row shorter than `ngram_size` forms a single n-gram."""
    # Zero-pad each row so that a short row's n-gram is complete and does not extend into the next row.
    starts = words.offsets[:-1] + np.arange(len(words)) * ngram_size
    padded = np.zeros(len(words.values) + (len(words) + 1) * ngram_size, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values

    rolling_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for offset in range(ngram_size):
        rolling_hashes *= _ROLLING_HASH_BASE
        rolling_hashes += padded[offset : offset - ngram_size]
    counts = np.maximum(words.lengths - ngram_size + 1, np.sign(words.lengths))
    return RaggedArray(
        splitmix64(rolling_hashes[concat_ranges(starts, counts)]),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> RaggedArray:
    """Return the distinct `hash_ngrams` values of each text in ascending order, after lowercasing ASCII letters."""
    shingles = hash_ngrams(hash_words(pc.ascii_lower(texts)), ngram_size)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])
