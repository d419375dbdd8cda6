"""Clean-up of free-text labels: acquisition channels, title-cased words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The known acquisition channels, in their canonical spelling.
KNOWN_CHANNELS = ("Ads", "Email", "Social", "Organic", "Referral", "Direct")


# White space removed around labels and cells: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    """Trim surrounding white space; an empty result becomes NULL."""
    t = strip_ws(text)
    return F.when(t != "", t)


def channel_of(raw: Column) -> Column:
    """Map a stored traffic_source spelling to a known channel.

    Everything from the first '?' (a tracking suffix) is dropped and white
    space trimmed; the rest is matched case-insensitively against the known
    channels. Empty or NULL gives 'Unknown', anything else 'Other'.
    """
    core = strip_ws(F.split(raw, r"\?", 2).getItem(0))
    low = F.lower(core)
    expr = F.when(raw.isNull() | (core == ""), F.lit("Unknown"))
    for name in KNOWN_CHANNELS:
        expr = expr.when(low == name.lower(), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def title_word(text: Column) -> Column:
    """First letter upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))
