"""Which channels lead to purchases, over all carts on a customer's way."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import channel_of
from cartlens.operators.sequence import with_previous
from cartlens.plans.kpis import is_abandoned, is_completed

START = "start"


def removal_effects(moves: dict[tuple[str, str], int], bought: dict[str, int], lost: dict[str, int]) -> dict[str, float | None]:
    """The share of purchases that would be lost without each channel.

    ``moves`` counts steps from a channel, or START, to a channel; ``bought``
    and ``lost`` count the ends of paths. Steps are taken with the frequencies
    counted, whatever came before (an absorbing Markov chain). None without
    purchases.
    """
    channels = sorted(set(bought) | set(lost) | {to for _, to in moves})
    place = {c: i for i, c in enumerate([START, *channels])}
    steps, ends = np.zeros((len(place), len(place))), np.zeros(len(place))
    for (origin, to), n in moves.items():
        steps[place[origin], place[to]] = n
    ends[1:] = [bought.get(c, 0) for c in channels]
    total = steps.sum(1) + ends + np.array([0] + [lost.get(c, 0) for c in channels])
    steps, ends = steps / np.maximum(total, 1)[:, None], ends / np.maximum(total, 1)

    def purchase(without: str | None = None) -> float:
        kept, paid = steps.copy(), ends.copy()
        if without:
            kept[place[without]], paid[place[without]] = 0, 0
        return float(np.linalg.solve(np.eye(len(place)) - kept, paid)[0])

    if not sum(bought.values()):
        return dict.fromkeys(channels)
    return {c: 1 - purchase(c) / purchase() for c in channels}


def channel_attribution(carts: DataFrame) -> DataFrame:
    """Completed carts credited to the channels that purchases depend on.

    A customer's carts in order form paths, each ending with a purchase or with
    the customer's last cart. removal_effect is the share of purchases that
    would be lost if all visitors of the channel were; attributed_carts splits
    the completed carts in proportion to it.
    """
    spark = carts.sparkSession
    steps = carts.where(F.col("customer_id").isNotNull() & (is_abandoned() | is_completed())).select(
        "customer_id", "cart_date", "abandoned", channel_of(F.col("traffic_source")).alias("channel"))
    order = [F.asc("cart_date"), F.desc("abandoned"), F.asc("channel")]
    on_path = F.when(F.col("previous.abandoned") == 1, F.col("previous.channel")).otherwise(F.lit(START))
    counted = with_previous(steps, "customer_id", order, ["abandoned", "channel"]).groupBy(on_path.alias("origin"), "channel").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(is_completed()).alias("completed"))
    rows = counted.collect()  # at most one for each two channels

    moves = {(r.origin, r.channel): r.carts for r in rows}
    total, bought = ({c: sum(r[n] for r in rows if r.channel == c) for c in sorted({r.channel for r in rows})} for n in ("carts", "completed"))
    # An unpaid cart is followed by another one or is its customer's last.
    lost = {c: total[c] - bought[c] - sum(n for (origin, _), n in moves.items() if origin == c) for c in total}
    effects = removal_effects(moves, bought, lost)
    whole = sum(e or 0.0 for e in effects.values())
    credit = {c: sum(bought.values()) * (effects[c] or 0.0) / whole if whole else 0.0 for c in total}
    return spark.createDataFrame(
        [(c, total[c], bought[c], effects[c], credit[c]) for c in total],
        "channel string, carts bigint, completed_carts bigint, removal_effect double, attributed_carts double")
