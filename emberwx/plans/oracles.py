"""Reference SQL (DuckDB dialect) stating what some queries return, for testing them."""

from __future__ import annotations

from emberwx.plans.reference_sql import BY_QUERY


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL over the feed tables registered as views."""
    return dict(BY_QUERY)
