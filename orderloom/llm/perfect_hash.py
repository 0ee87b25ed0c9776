"""A minimal perfect hash table that maps 64-bit keys to document locations, stored in one flat buffer.

Uses hash-and-displace, based on Pibiri and Trani, "PTHash" (SIGIR 2021). Keys are hashed into buckets of two on
average. Each bucket has a *pilot* that maps its keys to collision-free slots, so `n` keys fill exactly `n` slots. The
buffer holds the pilots followed by one record per slot, and a lookup reads one of each. An unknown key also maps to a
record but fails the fingerprint check. Fingerprints are a bijection of the keys, so there are no false positives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import find_runs, splitmix64

PILOT_DTYPE = np.dtype("<i4")
RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)

# Reads items of the given dtype at the given byte offsets of a buffer.
ItemReader = Callable[[np.dtype, np.ndarray], np.ndarray]


def build_hash_table(keys: np.ndarray, **fields: np.ndarray) -> bytes:
    """Build the serialized table for distinct `keys`, taking the other `RECORD_DTYPE` values from `fields`."""
    fingerprints = splitmix64(keys)
    if len(np.unique(fingerprints)) < len(keys):
        raise ValueError("The keys of a perfect hash must be different")
    buckets = _assign_buckets(fingerprints, len(keys))
    pilots = _find_pilots(fingerprints, buckets)
    slots = _compute_slots(fingerprints, pilots[buckets], len(keys))
    records = np.zeros(len(keys), RECORD_DTYPE)
    for name, values in (fields | {"fingerprint": fingerprints}).items():
        records[name][slots] = values
    return pilots.tobytes() + records.tobytes()


def lookup_keys(
    read_items: ItemReader, table_size: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the record each key hashes to in a table of `table_size` keys, and a mask of the keys that were found."""
    fingerprints = splitmix64(keys)
    pilots = read_items(
        PILOT_DTYPE, _assign_buckets(fingerprints, table_size) * PILOT_DTYPE.itemsize
    )
    records = read_items(
        RECORD_DTYPE,
        _bucket_count(table_size) * PILOT_DTYPE.itemsize
        + _compute_slots(fingerprints, pilots, table_size) * RECORD_DTYPE.itemsize,
    )
    return records, records["fingerprint"] == fingerprints


def make_buffer_reader(buffer: bytes) -> ItemReader:
    data = np.frombuffer(buffer, np.uint8)
    return lambda dtype, offsets: data[
        offsets[:, None] + np.arange(dtype.itemsize)
    ].view(dtype)[:, 0]


def make_file_reader(file: pa.NativeFile) -> ItemReader:
    return lambda dtype, offsets: np.frombuffer(
        b"".join(file.read_at(dtype.itemsize, offset) for offset in offsets), dtype
    )


def _bucket_count(table_size: int) -> int:
    return table_size // 2 + 1


def _assign_buckets(fingerprints: np.ndarray, table_size: int) -> np.ndarray:
    return (fingerprints % _bucket_count(table_size)).astype(np.int64)


def _compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, table_size: int
) -> np.ndarray:
    """Hash each key to a slot, seeded by its pilot. A negative pilot encodes a single-key bucket's slot as `~slot`."""
    return np.where(
        pilots < 0,
        ~pilots,
        (splitmix64(fingerprints ^ splitmix64(pilots)) % table_size).astype(np.int64),
    )


def _find_pilots(fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket.

    The largest buckets are placed first, while the most slots are free. Each pilot is tried on all pending buckets of
    the same size at once.
    """
    table_size = len(fingerprints)
    pilots = np.zeros(_bucket_count(table_size), PILOT_DTYPE)
    is_free = np.ones(table_size, bool)
    order = np.argsort(buckets)
    starts, bucket_sizes = find_runs(buckets[order])
    slot_owners = np.zeros(table_size, np.int64)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = order[
            starts[bucket_sizes == bucket_size, None] + np.arange(bucket_size)
        ]
        pilot = 0
        while len(pending):
            slots = _compute_slots(fingerprints[pending], np.array([pilot]), table_size)
            # When keys collide on a slot only one write wins, so reading it back detects the collision.
            slot_owners[slots] = pending
            fits = (is_free[slots] & (slot_owners[slots] == pending)).all(1)
            is_free[slots[fits]] = False
            pilots[buckets[pending[fits, 0]]] = pilot
            pending, pilot = pending[~fits], pilot + 1
    pilots[buckets[order[starts[bucket_sizes == 1]]]] = ~np.flatnonzero(is_free)
    return pilots
