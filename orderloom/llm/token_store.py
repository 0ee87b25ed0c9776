"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by `doc_id`.

    ids/*.bin        concatenated token ids of the documents, as little-endian unsigned integers with no metadata
    index/*.bin      one `perfect_hash` table per index partition; keys are assigned by XXH64 modulo the partition count
    shards/          Parquet: each `shard` in ascending order, with its `file`, `n_tokens` and global `start` offset
    parts/           Parquet: each index partition (`part`), with its `file` and `size`
    documents/       Parquet: each `doc_id` with its `shard`, `file`, `offset` and `n_tokens`, for sequential scans
    store.json       the tokenizer, bytes per token id and number of index partitions; written last

Tasks write the binary files directly through `pyarrow.fs`, using unique file names per attempt. Only files listed
in the committed Parquet manifests belong to the store, so failed or retried tasks cannot corrupt it.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import groupby
from typing import Self
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import perfect_hash
from orderloom.llm.arrays import RaggedArray, lengths_to_offsets, find_runs
from orderloom.llm.columns import with_running_total
from orderloom.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    map_groups,
    slice_by_weight,
    split_text_batches,
    sanitize_text,
)
from orderloom.llm.tokenizer import EOS_TOKEN_ID, Vocabulary
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.session import shuffle_partitions
from orderloom.sources import files

SHARD_TOKENS = 1 << 27

_KEYS_PER_PART = 1 << 20
_SHARDS_PER_TASK = 1 << 24
# Must match the seed of Spark's `xxhash64`.
_PART_SEED = 42
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. `fetch` and `scan` read with Spark; `get` reads a single document without Spark."""

    location: str
    tokenizer: str
    id_bytes: int
    parts: int

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        path: str,
        end_id: int = EOS_TOKEN_ID,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize each `text`, append `end_id`, and write the documents to a new path in ascending `doc_id` order.

        Shards roll over at a document boundary after about `shard_tokens` tokens, so documents are never split. A null
        or empty text is stored as just `end_id`. Every row is written: rows with a null `doc_id` come last and are not
        indexed, and a duplicate `doc_id` resolves to its first row. Other columns are ignored. Empty input produces
        an empty store. Raises `FileExistsError` if the path exists.
        """
        spark = docs_df.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists; a token store is written to a new path"
            )
        if not 0 < shard_tokens <= 1 << 32:
            raise ValueError("shard_tokens must be between 1 and 2**32")
        id_bytes = 2 if max(vocabulary.size - 1, end_id) < 1 << 16 else 4
        num_parts = max(docs_df.count() // _KEYS_PER_PART, shuffle_partitions(spark))
        store = cls(
            files.qualify_path(spark, path), vocabulary.version, id_bytes, num_parts
        )

        # Use the input partition id as the last range key, so rows with a hot `doc_id` can be split across partitions.
        texts_df = docs_df.select(
            F.col("doc_id").cast("bigint"),
            sanitize_text(),
            F.spark_partition_id().alias("origin"),
        )
        sort_keys = F.asc_nulls_last("doc_id"), F.col("origin")
        sorted_df = (
            texts_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys, "text")
            .drop("origin")
        )
        write_shards = partial(store._write_shards, vocabulary, end_id, shard_tokens)
        manifest_df = map_batches(
            sorted_df, write_shards, f"{_LOCATION_SCHEMA}, file string"
        )
        manifest_df.write.parquet(f"{store.location}/documents")
        store._write_tables(store._table(spark, "documents"))

        metadata = {
            "tokenizer": store.tokenizer,
            "id_bytes": id_bytes,
            "parts": num_parts,
        }
        files.write_text(spark, f"{store.location}/store.json", json.dumps(metadata))
        return store

    @classmethod
    def open(cls, location: str) -> Self:
        """Open the store at a URI or absolute path. A partially written store is treated as not found."""
        file_system, root = _resolve_filesystem(location)
        with file_system.open_input_stream(f"{root}/store.json") as metadata_file:
            return cls(location, **json.load(metadata_file))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""
        return self._table(spark, "documents").select("doc_id")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct `doc_id` in the index and read the matching documents.

        Returns `doc_id`, `start` (the global token offset), `n_tokens`, and `token_ids` as little-endian unsigned
        32-bit integers. Keys are streamed against their index partition, so there is no limit on their number.
        """
        distinct_keys_df = (
            keys.select(F.col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
            .transform(self._with_part)
        )
        joined_df = lookup_join(
            distinct_keys_df,
            Lookup.measured(self._table(keys.sparkSession, "parts")),
            ["part"],
            "inner",
        )
        partitioned_df = joined_df.repartition("part").sortWithinPartitions("part")
        return self._read(map_batches(partitioned_df, self._look_up, _LOCATION_SCHEMA))

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all stored documents, including unindexed ones, with the same schema as `fetch`."""
        return self._read(self._table(spark, "documents").drop("file"))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes two small index reads and one shard read."""
        digest = xxhash.xxh64_digest(
            int(doc_id).to_bytes(8, "little", signed=True), _PART_SEED
        )
        part = self._manifests["part"].get(
            int.from_bytes(digest, "big", signed=True) % self.parts
        )
        if part is None:
            return None
        with self._open(part["file"]) as index:
            [record], [found] = perfect_hash.lookup_keys(
                perfect_hash.make_file_reader(index), part["size"], np.array([doc_id])
            )
        if not found:
            return None
        return self._read_ids(
            self._manifests["shard"][record["shard"]]["file"],
            record["offset"],
            record["n_tokens"],
        )

    @cached_property
    def _manifests(self) -> dict[str, dict[int, dict]]:
        file_system, root = _resolve_filesystem(self.location)
        read_table = partial(pyarrow.parquet.read_table, filesystem=file_system)
        return {
            key: {row[key]: row for row in read_table(f"{root}/{key}s").to_pylist()}
            for key in ("part", "shard")
        }

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.location}/{name}")

    def _open(self, file: str) -> pa.NativeFile:
        file_system, root = _resolve_filesystem(self.location)
        return file_system.open_input_file(f"{root}/{file}")

    def _create(self, subdir: str, file_id: int) -> tuple[str, pa.NativeFile]:
        file_system, root = _resolve_filesystem(self.location)
        file_system.create_dir(f"{root}/{subdir}")
        file = f"{subdir}/{file_id:015}-{uuid4().hex}.bin"
        return file, file_system.open_output_stream(f"{root}/{file}")

    def _with_part(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(self.parts)))

    def _write_shards(
        self,
        vocabulary: Vocabulary,
        end_id: int,
        shard_tokens: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_shard_chunks() -> Iterator[tuple[int, pa.Array, RaggedArray]]:
            """Yield the task-local shard number, doc ids and token ids for each run of documents in the same shard."""
            token_offset = 0
            for batch in split_text_batches(batches):
                encoded = vocabulary.encode(batch["text"])
                token_ids = np.insert(
                    encoded.values, encoded.offsets[1:], end_id
                ).astype(f"<u{self.id_bytes}")
                offsets = lengths_to_offsets(encoded.lengths + 1)
                shards = (token_offset + offsets[:-1]) // shard_tokens
                for start, count in zip(*find_runs(shards)):
                    bounds = offsets[start : start + count + 1]
                    chunk_tokens = RaggedArray(
                        token_ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                    )
                    yield int(shards[start]), batch["doc_id"].slice(
                        start, count
                    ), chunk_tokens
                token_offset += offsets[-1]

        first_shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        for shard, (_, chunks) in enumerate(
            groupby(iter_shard_chunks(), lambda chunk: chunk[0]), first_shard
        ):
            (file, stream), tokens_written = self._create("ids", shard), 0
            with stream:
                for _, doc_ids, token_ids in chunks:
                    stream.write(token_ids.values)
                    locations = (
                        np.full(len(token_ids), shard),
                        tokens_written + token_ids.offsets[:-1],
                        token_ids.lengths,
                    )
                    yield pa.record_batch(
                        [doc_ids, *locations, pa.repeat(file, len(token_ids))],
                        ["doc_id", *_LOCATION_COLUMNS, "file"],
                    )
                    tokens_written += len(token_ids.values)

    def _write_tables(self, manifest_df: DataFrame) -> None:
        shards_df = manifest_df.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        shards_df = with_running_total(
            shards_df, "start", F.col("n_tokens"), [F.col("shard")]
        )
        shards_df.hint("rebalance").write.parquet(f"{self.location}/shards")

        deduplicated_df = (
            manifest_df.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
        )
        entries_df = self._with_part(deduplicated_df.select("doc_id", "place.*"))
        parts_df = map_groups(
            entries_df, ["part"], self._write_part, "part long, file string, size long"
        )
        parts_df.write.parquet(f"{self.location}/parts")

    def _write_part(self, entries: pa.Table) -> pa.Table:
        part = entries["part"][0].as_py()
        hash_table = perfect_hash.build_hash_table(
            entries["doc_id"].to_numpy(),
            **{name: entries[name].to_numpy() for name in _LOCATION_COLUMNS},
        )
        file, stream = self._create("index", part)
        with stream:
            stream.write(hash_table)
        return pa.table({"part": [part], "file": [file], "size": [len(entries)]})

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_index(file: str) -> perfect_hash.ItemReader:
            with self._open(file) as index:
                return perfect_hash.make_buffer_reader(index.read())

        for batch in batches:
            for start, count in zip(*find_runs(batch["part"].to_numpy())):
                keys = batch["doc_id"].slice(start, count).to_numpy()
                file, size = (batch[name][start].as_py() for name in ("file", "size"))
                records, found = perfect_hash.lookup_keys(load_index(file), size, keys)
                locations = {
                    name: records[name][found].astype(np.int64)
                    for name in _LOCATION_COLUMNS
                }
                yield pa.record_batch({"doc_id": keys[found]} | locations)

    def _read(self, locations_df: DataFrame) -> DataFrame:
        shard_lookup = Lookup.measured(
            self._table(locations_df.sparkSession, "shards").drop("n_tokens")
        )
        joined_df = lookup_join(locations_df, shard_lookup, ["shard"]).withColumn(
            "start", F.col("start") + F.col("offset")
        )
        # These rows are tiny compared with the reads they trigger, so AQE must not coalesce the partitions.
        partitioned_df = joined_df.repartition(
            shuffle_partitions(locations_df.sparkSession), "shard"
        )
        schema = "doc_id long, start long, n_tokens long, token_ids binary"
        return map_batches(
            partitioned_df.sortWithinPartitions("start"), self._read_documents, schema
        )

    def _read_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["n_tokens"].to_numpy(), SLICE_BYTES // 4
            ):
                chunk, payloads = batch[row_slice], []
                shards, offsets, lengths = (
                    chunk[name].to_numpy() for name in _LOCATION_COLUMNS
                )
                # Fetch contiguous documents in a shard with a single read.
                for start, count in zip(
                    *find_runs(shards, offsets - lengths_to_offsets(lengths)[:-1])
                ):
                    bounds = lengths_to_offsets(lengths[start : start + count])
                    token_ids = self._read_ids(
                        chunk["file"][start].as_py(), offsets[start], bounds[-1]
                    ).astype("<u4")
                    payloads += [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(token_ids, bounds[1:-1])
                    ]
                doc_metadata = chunk.select(["doc_id", "start", "n_tokens"])
                yield doc_metadata.append_column(
                    "token_ids", pa.array(payloads, pa.binary())
                )

    def _read_ids(self, file: str, offset: int, count: int) -> np.ndarray:
        with self._open(file) as shard:
            data = shard.read_at(
                int(count) * self.id_bytes, int(offset) * self.id_bytes
            )
        return np.frombuffer(data, f"<u{self.id_bytes}", count)


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a location, mapping Hadoop's `s3a` scheme to `s3`."""
    if location.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
