"""Batch-encode texts with a `tokenizers` vocabulary file, several times faster than encoding them individually."""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import RaggedArray, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# End-of-sequence token id appended to every document.
EOS_TOKEN_ID = 2

_MEMORY_BYTES = 32 << 20
_MAX_CACHE_CHUNKS = 256
_PIECES_PER_CALL = 512
# Pre-tokenizer regex of the word-level BPE vocabularies. Matches never contain whitespace or extend past a letter run.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output for the text after a word does not depend on that word.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. `version` combines its name and a content hash."""

    version: str
    size: int
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, file: str) -> Self:
        """Load a tokenizer JSON file. Relative paths are resolved against the `TOKENIZER_DIR` environment variable."""
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
        definition = path.read_text(encoding="utf-8")
        version = f"{path.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(version, size, spark.sparkContext.broadcast(definition))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as uint32 token ids. No special tokens are added, and any in the input are treated as text."""
        return _get_encoder(self.definition.value).encode(texts)


class CachingEncoder:
    """An encoder that tokenizes each distinct word once and keeps the result in a size-bounded cache.

    Texts are split where whitespace follows a visible character or punctuation follows a letter. This matches
    whole-text encoding only if the tokenizer also splits there, so other tokenizers encode whole texts instead.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.by_word = _supports_word_splitting(json.loads(definition))
        self._known = self._with_ids(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.by_word:
            return self._encode_each(texts)
        pieces, text_offsets = _split_at_word_boundaries(texts)
        dict_encoded = pieces.dictionary_encode()
        token_ids = RaggedArray.of_lists(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return RaggedArray(token_ids.values, token_ids.offsets[text_offsets])

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct `pieces`, encoding and caching any cache misses."""
        # Build the hash table on the input and probe it with the cached pieces, which keeps the table small.
        match_indices = pc.index_in(self._known["piece"], pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(pieces)) == 0
        )
        new_entries = self._with_ids(pieces.take(miss_indices))
        token_ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(match_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )

        cache = pa.concat_tables([self._known, new_entries])
        if cache.nbytes > _MEMORY_BYTES:
            # Frequent words tend to appear early, so evict the newer half when the cache is full.
            cache = cache.slice(0, len(cache) // 2)
        self._known = (
            cache.combine_chunks()
            if cache["piece"].num_chunks > _MAX_CACHE_CHUNKS
            else cache
        )
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _with_ids(self, pieces: pa.Array) -> pa.Table:
        return pa.table({"piece": pieces, "ids": self._encode_each(pieces).to_lists()})

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        token_ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), _PIECES_PER_CALL):
            batch = strings[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return RaggedArray(
            np.concatenate(token_ids), lengths_to_offsets(np.concatenate(lengths))
        )


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return an encoder cached per worker, so its word cache is reused across tasks."""
    return CachingEncoder(definition)


def _supports_word_splitting(definition: dict) -> bool:
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {"type": None}
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    is_byte_level = (
        first["type"] == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    is_word_level = first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (is_byte_level or is_word_level)
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(step in _LOCAL_NORMALIZERS for step in normalizer_steps)
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, zero-copy array of pieces, and return it with each text's offset into that array."""
    data = RaggedArray.of_texts(texts)
    candidates = np.flatnonzero(data.values[2:] <= ord(".")) + 2
    byte, prev_byte, prev2_byte = (data.values[candidates - lag] for lag in range(3))
    # Printable ASCII and two-byte UTF-8 characters from U+00C0 onward are known to be visible (not whitespace).
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (prev2_byte >= 0xC3) & (prev2_byte <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[candidates] = after_letter | (
        after_visible & ((byte == ord(" ")) | (byte == ord("\n")))
    )
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data.values)
    )
    return pieces, np.searchsorted(boundaries, data.offsets)
