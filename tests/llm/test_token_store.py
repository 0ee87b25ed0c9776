import zlib
from pathlib import Path

import numpy as np
import pytest

from orderloom.llm import perfect_hash, queries, recipe
from orderloom.llm.token_store import TokenStore
from tests.llm.support import (
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def collect_token_ids(df):
    return [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in df.orderBy("start").collect()
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    keys = np.random.default_rng(size).permutation(2 * size) * 7 - size
    stored_keys = keys[:size]
    unknown_keys = keys[size:]
    buffer = perfect_hash.build_hash_table(
        stored_keys, shard=stored_keys, offset=np.arange(size)
    )
    assert (
        len(buffer)
        == size * perfect_hash.RECORD_DTYPE.itemsize
        + (size // 2 + 1) * perfect_hash.PILOT_DTYPE.itemsize
    )

    records, found = perfect_hash.lookup_keys(
        perfect_hash.make_buffer_reader(buffer), size, stored_keys
    )
    assert (
        found.all()
        and (records["shard"] == stored_keys).all()
        and (records["offset"] == np.arange(size)).all()
    )
    assert not perfect_hash.lookup_keys(
        perfect_hash.make_buffer_reader(buffer), size, unknown_keys
    )[1].any()


def test_sample_round_trips_through_store(spark, sample, plain_ids):
    expected, start = [], 0
    for row in (
        recipe.read_table(spark, sample, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*plain_ids(row.text, recipe.STORE_TOKENIZER), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample), expected)


def test_shards_store_raw_ids_in_order_and_support_key_lookup(
    strained, vocabulary, plain_ids, tmp_path
):
    texts = {
        doc_id: generate_text(doc_id, doc_id % 23)
        for doc_id in [-(2**63), *range(-30, 90, 2), 2**63 - 1]
    }
    expected = {doc_id: [*plain_ids(text), 2] for doc_id, text in texts.items()}
    store_dir = tmp_path / "a store"
    TokenStore.write(
        make_documents(strained, texts), vocabulary, str(store_dir), shard_tokens=150
    )
    (store_dir / "ids" / "left-by-a-lost-task.bin").write_bytes(b"\xff" * 10)

    files = [
        row.file
        for row in strained.read.parquet(f"{store_dir}/shards")
        .orderBy("shard")
        .collect()
    ]
    raw_ids = np.concatenate(
        [np.fromfile(Path(store_dir, file), "<u2") for file in files]
    )
    assert len(files) > 8 and raw_ids.tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]

    store = TokenStore.open(str(store_dir))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert [store.get(doc_id) for doc_id in range(-31, 90, 2)] == [None] * 61
    keys_df = table(strained, [(4,), (4,), (5,), (None,), (-30,)], "doc_id long")
    assert collect_token_ids(store.fetch(keys_df)) == [
        (-30, expected[-30]),
        (4, expected[4]),
    ]
    assert dict(
        collect_token_ids(store.fetch(strained.range(-2000, 2000).toDF("doc_id")))
    ).keys() == set(range(-30, 90, 2))
    with pytest.raises(FileExistsError):
        TokenStore.write(make_documents(strained, texts), vocabulary, str(store_dir))


def test_handles_nulls_long_texts_duplicates_column_collisions_and_32_bit_ids(
    spark, vocabulary, plain_ids, target
):
    texts = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 100_000)),
        (None, "last"),
    ]
    docs_df = with_clashing_columns(table(spark, [(*row, None, None) for row in texts]))
    store = TokenStore.write(docs_df, vocabulary, target, end_id=70_000)
    expected = [(doc_id, [*plain_ids(text), 70_000]) for doc_id, text in texts]
    assert store.id_bytes == 4 and collect_token_ids(store.scan(spark)) == expected
    assert collect_token_ids(store.fetch(store.keys(spark))) == [
        *expected[:3],
        expected[4],
    ]


def test_handles_empty_input(spark, vocabulary, target):
    store = TokenStore.write(make_documents(spark, []), vocabulary, target)
    assert store.fetch(store.keys(spark)).collect() == [] and store.get(1) is None
