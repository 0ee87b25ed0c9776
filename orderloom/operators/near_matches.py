"""An exact similarity self-join on strings within edit distance 1.

Two distinct strings are one edit apart if and only if deleting the same position from both makes them equal, or
deleting one character from the longer gives the shorter. Joining on these deletion variants finds every match
without comparing unrelated strings, so the cost scales with string length and output size instead of
quadratically with block size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize
from orderloom.operators.joins import Lookup, lookup_join

# Variants are generated within windows of this many characters; the text outside a window is hashed only once.
_WINDOW = 256
# Sentinel `deleted` position for the unmodified text.
_NO_DELETION = -1
# Records with the same text are paired in tiles of about this size, so no single task writes all their pairs.
_TILE = 500


def find_near_pairs(df: DataFrame) -> DataFrame:
    """Find pairs of records (`id`, `block`, `text`) in the same block whose texts are within edit distance 1.

    IDs must be unique and all columns non-null. An edit inserts, deletes or substitutes one code point. Returns
    each pair once, as `id_a` < `id_b`, with its `block` and `distance`.
    """
    df = materialize(df)
    # Deduplicate before matching: each distinct text in a block is one spelling, identified by its smallest ID.
    spellings = Lookup.stored(
        df.groupBy("block", "text").agg(
            F.min("id").alias("spelling"), F.count("*").alias("size")
        )
    )
    links_df = _single_edit_links(spellings.rows).unionByName(
        _exact_match_links(spellings.rows)
    )
    members_df = lookup_join(df, spellings, ["block", "text"], "inner").select(
        "id", "spelling", F.pmod(F.xxhash64("id"), _tile_count("size")).alias("tile")
    )
    for side in "ab":
        tile_ids = F.explode(F.sequence(F.lit(0), _tile_count(f"size_{side}") - 1))
        links_df = links_df.withColumn(f"tile_{side}", tile_ids).join(
            _add_column_suffix(members_df, side).hint("merge"),
            [f"spelling_{side}", f"tile_{side}"],
        )
    return links_df.where(
        (F.col("distance") == 1) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "block",
        "distance",
    )


def _exact_match_links(spellings_df: DataFrame) -> DataFrame:
    """Return a self-link for each spelling shared by multiple records."""
    pair_cols = (
        F.col(name).alias(f"{name}_{side}")
        for name in ("spelling", "size")
        for side in "ab"
    )
    return spellings_df.where(F.col("size") > 1).select(
        *pair_cols, "block", F.lit(0).alias("distance")
    )


def _single_edit_links(spellings_df: DataFrame) -> DataFrame:
    """Return a link for each pair of spellings with an edit distance of exactly 1."""
    variants_df = _deletion_variants(spellings_df)
    is_substitution = (F.col("deleted_a") == F.col("deleted_b")) & (
        F.col("spelling_a") < F.col("spelling_b")
    )
    is_insertion = (F.col("deleted_a") == _NO_DELETION) & (
        F.col("deleted_b") != _NO_DELETION
    )
    condition = (F.col("variant_a") == F.col("variant_b")) & (
        is_substitution | is_insertion
    )
    # Force a sort-merge join: Spark underestimates the size of exploded rows and might broadcast them.
    pairs_df = _add_column_suffix(variants_df, "a").join(
        _add_column_suffix(variants_df, "b").hint("merge"), condition
    )
    links_df = pairs_df.select("spelling_a", "spelling_b").distinct()
    for side in "ab":
        links_df = links_df.join(
            _add_column_suffix(spellings_df, side), f"spelling_{side}"
        )
    # Variants are hashed, so verify each candidate pair to rule out rare collisions.
    is_match = (F.col("block_a") == F.col("block_b")) & (
        F.levenshtein("text_a", "text_b", 1) == 1
    )
    return links_df.where(is_match).select(
        "spelling_a",
        "spelling_b",
        "size_a",
        "size_b",
        F.col("block_a").alias("block"),
        F.lit(1).alias("distance"),
    )


def _deletion_variants(df: DataFrame) -> DataFrame:
    """For each window of each text, hash the unmodified text and every single-character deletion."""
    text = F.col("text")
    start = F.col("start")
    window = F.col("window")
    deleted = F.col("deleted")

    def hash_context(width: int) -> Column:
        return F.xxhash64(
            "block", "start", F.left(text, start), F.substr(text, start + width + 1)
        )

    windows_df = df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length(text), F.lit(_WINDOW)))
    ).select(
        "spelling",
        # Include one extra character, which shifts into the window after a deletion.
        F.substr(text, start + 1, F.lit(_WINDOW + 1)).alias("window"),
        hash_context(_WINDOW).alias("around_whole"),
        hash_context(_WINDOW + 1).alias("around_shortened"),
    )
    positions = F.sequence(
        F.lit(_NO_DELETION), F.least(F.length(window), F.lit(_WINDOW)) - 1
    )
    original_hash = F.xxhash64("around_whole", F.left(window, F.lit(_WINDOW)))
    deletion_hash = F.xxhash64(
        "around_shortened",
        F.concat(F.left(window, deleted), F.substr(window, deleted + 2)),
    )
    return windows_df.withColumn("deleted", F.explode(positions)).select(
        "spelling",
        "deleted",
        F.when(deleted == _NO_DELETION, original_hash)
        .otherwise(deletion_hash)
        .alias("variant"),
    )


def _tile_count(size: str) -> Column:
    return F.ceil(F.col(size) / _TILE)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
