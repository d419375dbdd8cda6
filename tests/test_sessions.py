"""Live shop visits against a direct computation, over a restart."""

from __future__ import annotations

import datetime as dt
import random

from cartlens.streaming import monthly, sessions

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = dt.datetime(2025, 5, 1)


def visits_by_hand(rows):
    out = {}
    for _, ts, user, kind in sorted((r for r in rows if r[1] and r[2] is not None), key=lambda r: (r[2], r[1])):
        own = out.setdefault(user, [])
        if not own or ts - own[-1][1] > dt.timedelta(minutes=30):
            own.append([ts, ts, 0, 0])
        own[-1] = [own[-1][0], ts, own[-1][2] + 1, own[-1][3] + (kind == "purchase")]
    return sorted((user, *v) for user, own in out.items() for v in own)


def test_visits_follow_events_in_any_order(spark, tmp_path):
    pick = random.Random(4)
    rows = [(i, START + dt.timedelta(minutes=pick.choice([0, 10, 30]) + 30 * pick.randint(0, 60)), pick.randint(1, 5), pick.choice(["view", "purchase", None]))
            for i in range(150)]
    rows += [rows[0], (200, None, 1, "view"), (201, START, None, "view"), (202, START - dt.timedelta(days=40), 1, "purchase"),
             (203, START + dt.timedelta(days=9), 9, "view"), (204, START + dt.timedelta(days=9, minutes=30, microseconds=1), 9, "view")]
    pick.shuffle(rows)
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for part in (rows[:70], rows[70:]):
        spark.createDataFrame(part, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(EVENTS).parquet(landing)
        monthly.run_to_end(sessions.start_sessions(stream, out, checkpoint))
    got = sessions.current_sessions(spark, out).collect()
    assert sorted(tuple(r)[:5] for r in got) == visits_by_hand(rows)
    latest = max(r.session_end for r in got)
    assert all(r.closed == (latest - r.session_end > dt.timedelta(minutes=30)) for r in got)
