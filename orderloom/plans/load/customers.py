"""Customer dimension: the latest record for each customer, with standardized contact details."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import UnorderedSourceError
from orderloom.functions.contacts import filled_email, phone_digits
from orderloom.functions.dates import parse_time
from orderloom.operators.frames import materialize
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.keys import latest_per_key, repeated_keys

_SOURCE_CHUNK_BITS = 16


def with_source_order(records: DataFrame) -> DataFrame:
    """Add a `source_seq` column that sorts in source order, unless it already exists.

    File sources are ordered by file path, then by row position within the file. In-memory rows keep their existing
    order. Any other source without the column has no defined order and raises `UnorderedSourceError`.
    """
    if "source_seq" in records.columns:
        return records
    # This id increases within a file block but does not order blocks, because Spark reads the largest first.
    row_position = F.monotonically_increasing_id().alias("place")
    if records.isLocal():
        return records.withColumn("source_seq", row_position)
    try:
        file_metadata = records.metadataColumn("_metadata")
    except AnalysisException as error:
        raise UnorderedSourceError(
            "Customer records that are not read from files need a column source_seq"
        ) from error
    block = F.struct(
        file_metadata["file_path"], file_metadata["file_block_start"]
    ).alias("block")
    return records.withColumn("source_seq", F.struct(block, row_position))


def source_chunk_id(records: DataFrame) -> Column:
    """Return an order-preserving id shared by each bounded chunk of consecutive records from `with_source_order`."""
    is_file_source = isinstance(records.schema["source_seq"].dataType, StructType)
    return (
        F.col("source_seq.block")
        if is_file_source
        else F.shiftright("source_seq", _SOURCE_CHUNK_BITS)
    )


def record_sort_keys() -> list[Column]:
    """Return keys that sort records oldest first: signup time (unparseable values first), then source position."""
    return [parse_time("signup_date"), F.col("source_seq")]


def get_latest_records(
    records: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the full, uncleaned latest record for each customer. All null ids are treated as one customer.

    `keep` limits the result to the given columns plus the customer id and signup date.
    """
    records = with_source_order(records)
    if keep is not None:
        records = records.select("customer_id", *keep, "signup_date", "source_seq")
    return latest_per_key(records, ["customer_id"], record_sort_keys()).drop(
        "source_seq"
    )


def clean_contacts(records: DataFrame) -> DataFrame:
    """Remove non-digits from phone numbers, trim emails, and replace blank emails with the placeholder."""
    return records.withColumns(
        {"email": filled_email("email"), "phone": phone_digits("phone")}
    )


def build_dimension(records: DataFrame) -> DataFrame:
    """Build one cleaned row per customer. Missing values are not backfilled from older records.

    A first pass over the ids finds customers with duplicate records, so only those records are sorted and shuffled.
    """
    ordered_records = with_source_order(records)
    duplicate_filter = KeyFilter.of(
        materialize(repeated_keys(records, ["customer_id"], "records").drop("records"))
    )
    unique_records = duplicate_filter.others(ordered_records).drop("source_seq")
    return clean_contacts(
        get_latest_records(duplicate_filter.candidates(ordered_records)).union(
            unique_records
        )
    )
