import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import linking, queries
from orderloom.llm.jaccard import drop_near_duplicates, jaccard_join
from orderloom.llm.segments import SegmentPartitioner, allocate_units
from orderloom.llm.words import shingle_sets
from tests.llm.support import (
    assert_matches_sql,
    find_connected_components,
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_clusters(texts, width=5, percent=75):
    def build_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [build_shingles(text) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    components = find_connected_components(range(len(sets)), edges)
    return [
        (doc_id, len(sets[doc_id]), component_id, degree)
        for doc_id, (degree, component_id) in components.items()
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 2)] = generate_text(
            rng.randrange(50), rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate texts with varying lengths, edits and truncations, plus shared boilerplate and a dense cluster."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c d",
        "a\tb\nc  d",
        "a b c d e",
    ]
    for size in (6, 9, 12, 19, 35, 37, 67, 70, 130, 150, 520):
        base_text = generate_text(seed * 1000 + size, size)
        texts += [
            apply_random_edits(base_text, rng, rng.randint(0, 1 + size // 25))
            for _ in range(10)
        ]
        texts += [
            " ".join(base_text.split()[: size * percent // 100])
            for percent in (60, 70, 74, 76, 80, 90)
        ]
    texts += [
        f"{generate_text(7, 60)} {generate_text(suffix_seed, rng.randint(5, 40))}"
        for suffix_seed in range(100, 140)
    ]
    return texts + [
        apply_random_edits(generate_text(8, 200), rng, rng.randint(0, 5))
        for _ in range(120)
    ]


def test_links_and_components_match_brute_force(spark):
    texts = generate_near_duplicates(1)
    assert_same_rows(
        jaccard_join(make_documents(spark, texts)), brute_force_clusters(texts)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 40)])
def test_small_tiles_and_shuffle_joins_match_brute_force(strained, width, percent):
    texts = generate_near_duplicates(2)
    result = jaccard_join(make_documents(strained, texts), width, percent, tile_sets=16)
    assert_same_rows(result, brute_force_clusters(texts, width, percent))


def test_deduplication_keeps_lowest_id_per_component(spark):
    texts = generate_near_duplicates(3)
    deduplicated = drop_near_duplicates(
        make_documents(spark, texts), tile_sets=16
    ).select("doc_id")
    assert_same_rows(
        deduplicated,
        {(component_id,) for _, _, component_id, _ in brute_force_clusters(texts)},
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    words = generate_text(14, 200).split()
    texts = [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(0, 200, 5)
    ]
    monkeypatch.setattr(linking, "_link_tile", lambda match, tile: 1 / 0)
    result = jaccard_join(make_documents(spark, texts * 2), tile_sets=8)
    assert_same_rows(result, [(doc_id, 196, 0, 79) for doc_id in range(80)])


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [
        generate_text(9, 104),
        generate_text(9, 79),
        generate_text(9, 61),
        generate_text(10, 104),
        generate_text(10, 78),
    ]
    expected = [
        (0, 100, 0, 1),
        (1, 75, 0, 2),
        (2, 57, 0, 1),
        (3, 100, 3, 0),
        (4, 74, 4, 0),
    ]
    assert_same_rows(jaccard_join(make_documents(spark, texts)), expected)


def test_finds_matches_when_all_shingles_hash_to_one_segment(spark):
    words = [f"w{i}" for i in range(2000)]
    lowest_hash_indices = np.argsort(shingle_sets(pa.array(words), 1).values)[:12]
    skewed_words = [words[index] for index in lowest_hash_indices]
    texts = [" ".join(skewed_words), " ".join(skewed_words[:9])]
    assert SegmentPartitioner(75).spare_units(shingle_sets(pa.array(texts), 1))[0] < 0
    assert_same_rows(
        jaccard_join(make_documents(spark, texts), width=1),
        [(0, 12, 0, 1), (1, 9, 0, 1)],
    )


def test_allocation_is_within_one_unit_of_optimal():
    rng = np.random.default_rng(0)
    for _ in range(100):
        first_unit_costs, second_unit_costs, is_wide = (
            rng.integers(0, 9, 5) * 1.0,
            rng.integers(0, 9, 5),
            rng.random(5) < 0.7,
        )
        capacity = 5 + is_wide.sum()
        required = rng.integers(1, capacity)

        def compute_cost(units):
            return (
                first_unit_costs * (np.array(units) > 0)
                + second_unit_costs * (np.array(units) > 1)
            ).sum()

        units = allocate_units(
            np.zeros(5, int),
            first_unit_costs,
            second_unit_costs,
            is_wide,
            np.full(5, capacity - required),
        )
        options = product(*(range(2 + wide) for wide in is_wide))
        assert units.sum() == required and (units <= 1 + is_wide).all()
        assert compute_cost(units) <= min(
            compute_cost(option) for option in options if sum(option) == required + 1
        )


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.text_duplicates(spark, sample), "text_duplicates", sample
    )


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    short = generate_text(11, 30)
    other = generate_text(12, 30)
    long = generate_text(13, 60_000)
    texts = [
        (None, short),
        (1, short),
        (1, short),
        (2, short),
        (3, other),
        (3, None),
        (4, ""),
        (5, ""),
        (6, long),
    ]
    docs = with_clashing_columns(
        table(spark, [(*row, None, None) for row in [*texts, (7, f"{long} and more")]])
    )
    singletons = [
        (None, 26, None, 0),
        (3, 26, 3, 0),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
    ]
    linked = [
        (1, 26, 1, 2),
        (1, 26, 1, 2),
        (2, 26, 1, 2),
        (6, 59_996, 6, 1),
        (7, 59_998, 6, 1),
    ]
    assert_same_rows(jaccard_join(docs), singletons + linked)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "row"),
        [(doc_id, "mine") for doc_id in (None, 1, 3, 3, 4, 5, 6)],
    )


def test_handles_empty_input_and_blank_documents(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
    assert_same_rows(
        jaccard_join(make_documents(spark, [None, " "])), [(0, 0, 0, 0), (1, 0, 1, 0)]
    )
