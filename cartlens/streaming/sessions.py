"""Shop visits followed live.

Each user's visits are kept as streaming state. An event extends a visit, starts
one, or, if it comes late, joins two, in whatever order events arrive. Every
micro-batch appends the visits that it changed, each file once even if the batch
is replayed, and the latest change of a visit counts. A visit is closed once a
pause has passed since its last event; a late event may still extend it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PAUSE_MINUTES = 30  # a longer pause ends a visit
_PAUSE = PAUSE_MINUTES * 60_000_000

Visit = tuple[int, int, int, int]  # first and last event in microseconds, events, purchases
_CHANGES = "user_id long, start long, end long, events long, purchases long, change long"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def joined_visits(visits: list[Visit]) -> list[Visit]:
    """Visits in order, those at most a pause apart being one."""
    out: list[Visit] = []
    for first, last, events, purchases in sorted(visits):
        if out and first - out[-1][1] <= _PAUSE:
            before = out.pop()
            first, last, events, purchases = before[0], max(before[1], last), before[2] + events, before[3] + purchases
        out.append((first, last, events, purchases))
    return out


def _follow(key: tuple, batches: Iterator[Any], state: GroupState) -> Iterator[Any]:
    import pandas as pd

    *lists, change = state.get if state.exists else ([], [], [], [], 0)
    known: list[Visit] = [tuple(map(int, v)) for v in zip(*lists)]
    arrived = [(t, t, 1, bought) for batch in batches for t, bought in zip(batch["at"].tolist(), batch["bought"].tolist())]
    visits = joined_visits(known + joined_visits(arrived))
    state.update((*[list(c) for c in zip(*visits)], change + 1))
    # A visit that an earlier event now begins is taken back under its old start.
    starts = {v[0] for v in visits}
    changed = sorted(set(visits) - set(known)) + [(v[0], v[1], 0, 0) for v in known if v[0] not in starts]
    yield pd.DataFrame([(key[0], *v, change) for v in changed], columns=["user_id", "start", "end", "events", "purchases", "change"])


def session_changes(events: DataFrame, ts: str = "ts") -> DataFrame:
    """The visits that each micro-batch of ``events`` changes. Events without a
    user or a time take no part."""
    at = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, CAST({ts} AS TIMESTAMP_NTZ))")
    known = events.where(F.col("user_id").isNotNull() & F.col(ts).isNotNull()).select(
        F.col("user_id").cast("long"), at.alias("at"), F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("long").alias("bought"))
    lists = ", ".join(f"{c} array<long>" for c in ("starts", "ends", "events", "purchases"))
    return known.groupBy("user_id").applyInPandasWithState(_follow, _CHANGES, f"{lists}, change long", "append", GroupStateTimeout.NoTimeout)


def start_sessions(events: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Follow the visits in a stream of events, writing what changes to ``out_dir``."""
    writer = session_changes(events).writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every visit as it stands: user_id, session_start, session_end, events,
    purchases, and whether it is closed as of the latest event of all users."""
    def time(micros: str) -> Column:
        return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")

    changes = spark.read.parquet(out_dir)
    latest = changes.groupBy("user_id", "start").agg(F.max_by(F.struct("end", "events", "purchases"), "change").alias("v")).where("v.events > 0")
    closed = F.col("v.end") + _PAUSE < changes.agg(F.max("end")).scalar()
    return latest.select("user_id", time("start").alias("session_start"), time("v.end").alias("session_end"), "v.events", "v.purchases", closed.alias("closed"))
