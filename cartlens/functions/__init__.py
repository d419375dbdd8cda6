"""Column expressions shared by the jobs: exact rounding, UTC calendar parts,
bands and label clean-up. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from cartlens.functions.numeric import (
    money,
    money_cents,
    money_ratio,
    pct,
    round_div,
)
from cartlens.functions.calendar import utc_day, utc_month
from cartlens.functions.labels import channel_of, title_word, KNOWN_CHANNELS

__all__ = [
    "money",
    "money_cents",
    "money_ratio",
    "pct",
    "round_div",
    "utc_day",
    "utc_month",
    "channel_of",
    "title_word",
    "KNOWN_CHANNELS",
]
