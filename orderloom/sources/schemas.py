"""Source table names and their required schemas."""

from collections.abc import Iterable, Mapping

# Required columns and their types, by role. Dates are strings so that malformed values reach validation intact.
ROLE_COLUMNS = {
    "customers": {
        "customer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "signup_date": "string",
    },
    "orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "string",
        "total_amount": "double",
        "currency": "string",
        "status": "string",
    },
    "exchange_rates": {
        "currency": "string",
        "rate_to_usd": "double",
        "date": "string",
    },
}

# Snapshot and change feed table names, by role.
SNAPSHOT_TABLES = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "exchange_rates": "raw_rates",
}
FEED_TABLES = {
    "customers": "customer_feed",
    "orders": "order_feed",
    "exchange_rates": "rate_feed",
}

# Every feed row starts with its arrival sequence number and the timestamp of the change at the source.
FEED_COLUMNS = {"feed_seq": "bigint", "changed_at": "timestamp_ntz"}
# Sort key for the versions of a record, from oldest to latest.
FEED_ORDER = ["changed_at", "feed_seq"]


def role_columns(role: str) -> dict[str, str]:
    """Return the required column names and types for a role."""
    if role not in ROLE_COLUMNS:
        raise ValueError(
            f"Unknown source role {role!r}; the roles are {', '.join(ROLE_COLUMNS)}"
        )
    return ROLE_COLUMNS[role]


def feed_columns(role: str) -> dict[str, str]:
    """Return the column names and types of a role's change feed."""
    return FEED_COLUMNS | role_columns(role)


def missing_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str]
) -> list[str]:
    """Return the sorted names of missing required columns. The comparison is case-sensitive."""
    return sorted(set(required_cols).difference(actual_cols))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
