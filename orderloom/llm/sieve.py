"""Find the few index entries with duplicate signatures in a large, mostly unique dataset.

A corpus has roughly one entry per word, so entries are shuffled as arrays, one per batch and hash bucket, and
only matching entries are expanded into rows.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import RaggedArray, positions_in_runs, find_runs, splitmix64
from orderloom.llm.tasks import (
    bucket_count,
    repartition_by_bucket,
    map_batches,
    map_groups,
)

Entries = dict[str, np.ndarray]

_ENTRIES_PER_BUCKET = 1 << 19
# Maximum entries with the same signature and roles that a batch sends to their bucket. The rest are flagged as
# matched and salted across buckets to avoid skew.
_EQUAL_PER_BATCH = 4


def find_matching_entries(
    df: DataFrame,
    make_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
    schema: str,
    entry_count: int,
    roles: Sequence[str] = (),
) -> DataFrame:
    """Return the entries built from `df` whose 64-bit `signature` is duplicated, possibly with a few false positives.

    `schema` defines the entry columns; a narrower signature type saves bytes but yields more false positives.
    `roles` lists boolean columns, each of which must be true for at least one entry with that signature.
    `entry_count` is the estimated number of entries.

    Row order within each partition must be deterministic, so that a retried task routes each entry to the same bucket.
    """
    entry_schema = StructType.fromDDL(schema)
    dtypes = {
        field.name: field.type.to_pandas_dtype()
        for field in to_arrow_schema(entry_schema)
    }
    num_buckets = bucket_count(df.sparkSession, entry_count / _ENTRIES_PER_BUCKET)
    array_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in entry_schema
    )
    packets_df = map_batches(
        df,
        lambda batches: (
            _partition_entries(entries, dtypes, roles, num_buckets)
            for entries in make_entries(batches)
        ),
        f"bucket int, {array_ddl}, matched array<boolean>",
    )
    return map_groups(
        repartition_by_bucket(packets_df, "bucket"),
        ["bucket"],
        partial(_filter_matched, list(dtypes), roles),
        schema,
    )


def _partition_entries(
    entries: Entries, dtypes: dict[str, type], roles: Sequence[str], num_buckets: int
) -> pa.RecordBatch:
    hashes = splitmix64(entries["signature"])
    group_keys = hashes + sum(
        entries[role].astype(np.uint64) << bit for bit, role in enumerate(roles)
    )
    key_order = np.argsort(group_keys)
    matched = np.empty(len(hashes), bool)
    matched[key_order] = (
        positions_in_runs(find_runs(group_keys[key_order])[1]) >= _EQUAL_PER_BATCH
    )
    hashes[matched] = splitmix64(
        hashes[matched] + np.flatnonzero(matched).astype(np.uint64)
    )

    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    offsets = np.append(starts, len(order))
    columns = {
        name: entries[name].astype(dtype, copy=False) for name, dtype in dtypes.items()
    } | {"matched": matched}
    arrays = {
        name: RaggedArray(values[order], offsets).to_lists()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32)} | arrays
    )


def _filter_matched(
    names: Sequence[str], roles: Sequence[str], packets: pa.Table
) -> pa.Table:
    entries = {
        name: RaggedArray.of_lists(packets[name]).values for name in (*names, "matched")
    }
    order = np.argsort(entries["signature"])
    starts, counts = find_runs(entries["signature"][order])
    has_match = counts > 1
    for role in roles:
        has_match &= np.logical_or.reduceat(entries[role][order], starts)
    matched_indices = order[np.repeat(has_match, counts) | entries["matched"][order]]
    return pa.table({name: entries[name][matched_indices] for name in names})
