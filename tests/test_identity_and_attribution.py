import datetime as dt
import random

from shoplake.operators.attribution import order_attribution
from shoplake.operators.identity import connected_components, resolve_visitors

START = dt.datetime(2024, 2, 1)


def _components(links):
    group = {}
    for a, b in links:
        group.setdefault(a, a), group.setdefault(b, b)
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((5000, i) for i in range(5001, 5400)), (7000, 7000), (7001, 7002), (7002, 7001), (7001, 7001)]
    links += [(rng.randrange(8000, 8300), rng.randrange(8000, 8300)) for _ in range(130)]
    got = connected_components(spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")).collect()
    assert len(got) == len({r.node for r in got}) and {r.node: r.component for r in got} == _components(links)


def _persons(clicks):
    node = lambda user, visitor: [n for n in ((0, user, "") if user is not None else None, (1, 0, visitor) if visitor is not None else None) if n]
    found = _components([(n[0], n[-1]) for n in (node(u, v) for u, v in clicks) if n])
    name = lambda n: f"user:{n[1]}" if n[0] == 0 else f"anonymous:{n[2]}"
    out = {}
    for pair in clicks:
        for n in node(*pair):
            key = ("user", str(n[1])) if n[0] == 0 else ("anonymous", n[2])
            out[key] = (name(found[n]), out.get(key, ("", 0))[1] + 1)
    return out


def test_visits_before_sign_in_belong_to_the_person(spark):
    clicks = [(9, "x"), (None, "x"), (10, "x"), (10, "y"), (None, "Y"), (None, "y"), (None, None), (12, None), (None, "12"), (None, "b"), (None, "a"), (9, "x")]
    got = {(r.id_type, r.id_value): (r.person_id, r.clicks) for r in resolve_visitors(
        spark.createDataFrame(clicks, "user_id long, anonymous_id string")).collect()}
    assert got == _persons(clicks)
    assert got["anonymous", "y"] == ("user:9", 2) and got["anonymous", "12"] == ("anonymous:12", 1) and got["user", "12"] == ("user:12", 1)
    rng = random.Random(8)
    many = [(rng.choice([None, *range(60)]), rng.choice([None, *map(str, range(80))])) for _ in range(150)]
    got = {(r.id_type, r.id_value): (r.person_id, r.clicks) for r in resolve_visitors(
        spark.createDataFrame(many, "user_id long, anonymous_id string")).collect()}
    assert got == _persons(many)


def test_orders_are_credited_to_the_latest_visit(spark):
    rng = random.Random(4)
    at = lambda: START + dt.timedelta(minutes=rng.choice([0, 30, 60, rng.randrange(60 * 24 * 80)]))
    clicks = [(f"e{i}", rng.choice(["s1", "s2", "s3", "s4", None]), rng.choice([1, 2, 3, None]), at(), rng.choice(["mobile", "desktop"]),
               rng.choice([None, "/a", "/b"])) for i in range(60)]
    orders = [(f"o{i}", rng.choice([1, 2, 3, 4]), rng.choice(["shipped", "cancelled", "confirmed"]), rng.choice([None, at(), at(), at()]), float(i)) for i in range(60)]
    limit = dt.timedelta(days=30)
    clicks += [("edge", "s5", 5, START, "tablet", None), ("late", "s5", 6, START, "tablet", None)]
    orders += [("in", 5, "shipped", START + limit, 1.0), ("out", 6, "shipped", START + limit + dt.timedelta(microseconds=1), 1.0)]
    got = order_attribution(spark.createDataFrame(orders, "order_id string, user_id long, status string, created_at timestamp, total_amt double"),
                            spark.createDataFrame(clicks, "event_id string, session_id string, user_id long, event_ts timestamp, device string, referrer string"))
    want = []
    for oid, user, status, created, total in orders:
        if status == "cancelled":
            continue
        fits = [c for c in clicks if c[1] and c[2] == user and created and dt.timedelta(0) <= created - c[3] <= limit]
        touch = (None,) * 4
        if fits:
            last = max(c[3] for c in fits)
            e = min((c for c in fits if c[3] == last), key=lambda c: c[0])
            pages = sorted((c[3], c[0], c[5]) for c in clicks if c[1] == e[1] and c[5])
            touch = (e[1], e[4], e[3], pages[0][2] if pages else None)
        want.append((oid, user, created, total, *touch))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert {r[0]: r[4] for r in want}["in"] == "s5" and {r[0]: r[4] for r in want}["out"] is None
