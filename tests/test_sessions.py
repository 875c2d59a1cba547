import datetime as dt
import random

from shoplake.operators.sessions import event_gaps, sessionize_by_gap

BASE = dt.datetime(2024, 1, 1, 23, 0, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id string, session_id string, event_ts timestamp")


def _brute_sessions(rows, timeout_us=30 * 60 * 10**6):
    out = []
    by_key = {}
    for eid, sid, ts in rows:
        if sid is not None:
            by_key.setdefault(sid, []).append((ts, eid))
    for sid, evs in by_key.items():
        evs.sort()
        cur = [evs[0][0], evs[0][0], 1]
        for ts, _ in evs[1:]:
            gap = (ts - cur[1]) // dt.timedelta(microseconds=1)
            if gap > timeout_us:
                out.append((sid, cur[0], cur[1], cur[2]))
                cur = [ts, ts, 1]
            else:
                cur[1], cur[2] = ts, cur[2] + 1
        out.append((sid, cur[0], cur[1], cur[2]))
    return sorted(out)


def test_gap_of_exactly_the_timeout_does_not_split(spark):
    rows = [("a1", "s", BASE), ("a2", "s", BASE + dt.timedelta(minutes=30)),
            ("a3", "s", BASE + dt.timedelta(minutes=60, microseconds=1)),
            ("b1", "t", BASE), ("n1", None, BASE)]
    got = sorted(tuple(r[:4]) for r in sessionize_by_gap(_events(spark, rows)).collect())
    assert got == [("s", BASE, BASE + dt.timedelta(minutes=30), 2),
                   ("s", BASE + dt.timedelta(minutes=60, microseconds=1), BASE + dt.timedelta(minutes=60, microseconds=1), 1),
                   ("t", BASE, BASE, 1)]


def test_sessions_match_brute_force_across_hours(spark):
    rng = random.Random(7)
    rows, t = [], BASE
    for i in range(600):
        t += dt.timedelta(seconds=rng.choice([5, 60, 600, 1800, 1801, 4000, 0]))
        rows.append((f"e{i:04d}", rng.choice(["hot", "hot", "hot", "x", "y", None]), t))
    got = sorted(tuple(r[:4]) for r in sessionize_by_gap(_events(spark, rows)).collect())
    assert got == _brute_sessions(rows)


def test_event_gaps_match_brute_force(spark):
    rng = random.Random(3)
    rows, t = [], BASE
    for i in range(400):
        t += dt.timedelta(seconds=rng.choice([0, 1, 59, 1800, 3601]), microseconds=rng.choice([0, 500000]))
        rows.append((f"e{i:04d}", rng.choice(["hot", "hot", "z", None]), t))
    got = {r["event_id"]: (r["prev_event_ts"], r["time_since_prev_min"]) for r in event_gaps(_events(spark, rows)).collect()}
    expect = {}
    last = {}
    for eid, sid, ts in sorted(rows, key=lambda r: (r[2], r[0])):
        if sid is None:
            expect[eid] = (None, None)
            continue
        prev = last.get(sid)
        gap = None if prev is None else (int(ts.timestamp()) - int(prev.timestamp())) / 60.0
        expect[eid] = (prev, gap)
        last[sid] = ts
    assert got == expect
