"""Column expressions: dates, hashes and safe ratios."""

from mercato.functions.columns import (
    date_parts,
    elapsed_days,
    parse_timestamp,
    safe_ratio,
    seeded_hash,
)

__all__ = ["date_parts", "elapsed_days", "parse_timestamp", "safe_ratio", "seeded_hash"]
