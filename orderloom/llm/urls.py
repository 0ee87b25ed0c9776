"""Allow or block URLs by host and path rules, using only built-in Spark functions.

As in the Safe Browsing protocol, each URL is expanded into combinations of host suffixes and path prefixes. These
candidates are equi-joined to the rules on the first four bytes of their SHA-256 digests, and matches are verified
against the full digest. Only suffixes and prefixes that could match a rule are generated, and URLs the rules cannot
distinguish are deduplicated before expansion, so a hot host with a third of all pages costs no more than any other.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import join_lookup_columns
from orderloom.operators.frames import create_small_dataframe, materialize_observed
from orderloom.operators.joins import Lookup, lookup_join, total_bytes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (action, host, path) tuples."""
    return create_small_dataframe(
        spark, rules, "action string, host string, path string"
    )


def apply_url_rules(
    pages: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its highest-precedence matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path follows,
    up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules_df` can be any size and has the columns `action`, `host` and `path`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null or empty path matches all paths. The longest rule
    takes precedence, with ties broken by longer host, then block over allow. If no rule matches, `rule` is null and
    the verdict is `default`. Raises `ValueError` if a rule has no host or an action other than allow or block.

    Each input row is returned once, so duplicates are preserved and get the same verdict. Other columns pass through,
    unless replaced by an output column of the same name. Either DataFrame may be empty.
    """
    rule_lookup, max_labels, path_lengths = _hash_rules(rules_df)
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})

    # Truncate the host and path to the parts that can affect rule matching.
    join_keys = {
        "host_tail": F.substring_index("host", ".", -max_labels),
        "path_head": F.substring("path", 1, max(path_lengths, default=0)),
    }
    url_keys_df = parsed_df.select(
        *(expr.alias(name) for name, expr in join_keys.items())
    ).distinct()
    candidates_df = _expand_candidates(url_keys_df, path_lengths)
    matches_df = lookup_join(candidates_df, rule_lookup, ["prefix"], "inner")
    # Use `startswith` because Spark would push an equality into the join, making the full digest a join key.
    verified_df = matches_df.where(F.startswith("digest", "rule_digest"))
    best_matches_df = verified_df.groupBy(*join_keys).agg(
        F.max(F.struct("precedence", "rule", "verdict")).alias("winner")
    )
    result_df = join_lookup_columns(
        parsed_df,
        Lookup.stored(
            best_matches_df.select(*join_keys, "winner.rule", "winner.verdict")
        ),
        join_keys,
    )
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _hash_host_and_path(host: Column, path: Column, digest_col: str) -> list[Column]:
    # Hosts never contain "?", so distinct (host, path) pairs always produce distinct hash inputs.
    digest = F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))
    prefix = F.conv(F.hex(F.substring(digest, 1, _PREFIX_BYTES)), 16, 10).cast("bigint")
    return [prefix.alias("prefix"), digest.alias(digest_col)]


def _hash_rules(rules_df: DataFrame) -> tuple[Lookup, int, list[int]]:
    """Validate and hash the rules. Returns the rule lookup, maximum host label count and distinct path lengths."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    action = F.col("action")
    is_valid = (F.length(host) > 0) & action.isin(ALLOW, BLOCK)
    precedence = F.struct(
        F.length(host) + F.length(path), F.length(host), action == BLOCK
    )
    hashed_df = rules_df.select(
        *_hash_host_and_path(host, path, "rule_digest"),
        F.concat(host, path).alias("rule"),
        F.when(is_valid, action).alias("verdict"),
        precedence.alias("precedence"),
        F.array_size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).distinct()
    materialized_df, metrics = materialize_observed(
        hashed_df,
        size=total_bytes(hashed_df),
        unsound=F.count_if(F.col("verdict").isNull()),
        most_labels=F.coalesce(F.max("labels"), F.lit(1)),
        path_lengths=F.array_join(
            F.collect_set("path_length").cast("array<string>"), " "
        ),
    )
    if metrics["unsound"]:
        raise ValueError(
            f"{metrics['unsound']} rules lack a host or an action of {ALLOW} or {BLOCK}"
        )
    lookup = Lookup(materialized_df.drop("labels", "path_length"), metrics["size"])
    return (
        lookup,
        metrics["most_labels"],
        sorted(map(int, metrics["path_lengths"].split())),
    )


def _expand_candidates(url_keys_df: DataFrame, path_lengths: list[int]) -> DataFrame:
    """Explode each URL key into the hashed (host suffix, path prefix) pairs that could match a rule."""
    label_counts = F.sequence(F.lit(1), F.array_size(F.split("host_tail", r"\.")))
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path_head"),
    )
    exploded_df = url_keys_df.withColumn("labels", F.explode(label_counts)).withColumn(
        "length", F.explode(prefix_lengths)
    )
    host_suffix = F.call_function(
        "substring_index", F.col("host_tail"), F.lit("."), -F.col("labels")
    )
    return exploded_df.select(
        *url_keys_df.columns,
        *_hash_host_and_path(host_suffix, F.left("path_head", "length"), "digest"),
    )
