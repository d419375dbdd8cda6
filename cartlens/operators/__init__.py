"""Reusable relational operators the KPI plans are built from."""

from cartlens.operators.rates import (
    rate_by,
    rate_from_counts,
    share_of_total,
    share_within,
    with_rate,
)
from cartlens.operators.ranking import top_k_per_group, top_k_overall

__all__ = [
    "rate_by",
    "rate_from_counts",
    "share_of_total",
    "share_within",
    "with_rate",
    "top_k_per_group",
    "top_k_overall",
]
