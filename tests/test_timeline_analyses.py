"""Analyses of the timeline against plain-Python versions that follow the definitions word for word.

All posts, accounts and places below are made up for the tests.
"""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from moodmap.operators import (account_spans, bursts, hot_spots, mood_shifts, region_guess, routes,
                               tag_rules)

SCHEMA = ("post_id long, author string, posted_at timestamp, day date, tags array<string>, label double, "
          "commune_id string, canton string")
START = dt.datetime(2016, 3, 30, tzinfo=dt.timezone.utc)
ODD_ROWS = [(9001, None, None, None, None, None, None, None), (9002, "a1", None, None, [None, "Lake"], 0.0, "p1", "AA"),
            (9003, None, START, START.date(), [], 1.0, None, None), (9004, "a1", START, START.date(), ["lake", "LAKE"], None, "p2", "AA")]


def made_posts(count=900, seed=3):
    """Posts of a few accounts over two months; one account posts most, and two post the same tags together."""
    rng, rows = random.Random(seed), []
    tags = ["Lake", "lake", "sun", "snow", "Food", "city", "alps", "zurich", "t1", "t2", "t3"]
    for i in range(count):
        at = START + dt.timedelta(seconds=rng.randrange(60 * 86400), microseconds=rng.choice([0, 1]))
        place = rng.choice([None, "p1", "p2", "p3", "p4"])
        happy = [0.7, 0.1, 0.2] if at > START + dt.timedelta(days=30) else [0.1, 0.3, 0.6]
        author = rng.choice(["busy"] * 8 + [f"a{k}" for k in range(20)])
        rows.append((i, author, at, at.date(), rng.sample(tags, rng.randrange(6)),
                     rng.choice([None, rng.choices([0.0, 1.0, 2.0], happy)[0]]), place, place and {"p4": "BB"}.get(place, "AA")))
    for i in range(6):
        at = START + dt.timedelta(days=9 * i + 1)
        for k, author in enumerate(["bot1", "bot2", "bot3"][: 3 if i < 2 else 2]):
            later = at + dt.timedelta(minutes=10 * (k == 1))
            rows.append((2000 + 3 * i + k, author, later, later.date(), ["PromoA", "promob", "t1"], None, None, None))
    return rows + ODD_ROWS


@pytest.fixture(scope="module")
def posts(spark):
    rows = made_posts()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def lowered(tags):
    return {t.lower() for t in tags or [] if t is not None}


def close(got, want):
    """Equal rows by key (their leading values that aren't floats), with nearly equal numbers."""
    def split(rows):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r if not isinstance(v, float)):
                [v for v in r if isinstance(v, float)] for r in rows}
    got, want = split(map(tuple, got)), split(want)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9)


def test_hot_spots(spark, posts):
    rng = random.Random(1)
    points = [(f"p{i}", 46.5 + rng.random() / 3, 7 + rng.random() / 3) for i in range(5)] + [("far", -80.0, 179.99), ("away", -80.0, -179.99)]
    rows = [(i, None, None, None, None, rng.choice([0.0, 1.0, 2.0]), p, "AA") for i, (p, _, _) in enumerate(points * 5)]
    rows += [(99, None, None, None, None, 0.0, "no point", "AA")]
    scores = defaultdict(list)
    for r in rows[:-1]:
        scores[r[6]].append({0.0: 0.7, 1.0: 0.3, 2.0: 0.0}[r[5]])
    mean_of = {p: sum(s) / len(s) for p, s in scores.items()}
    n, mean, spread = len(mean_of), np.mean(list(mean_of.values())), np.std(list(mean_of.values()))

    def apart(a, b):
        (x, y), (u, v) = (tuple(map(math.radians, p[1:])) for p in (a, b))
        return 6371 * math.acos(min(1, math.sin(x) * math.sin(u) + math.cos(x) * math.cos(u) * math.cos(y - v)))

    want = []
    for a in points:
        near = [mean_of[b[0]] for b in points if apart(a, b) <= 15]
        k = len(near)
        want.append((a[0], len(scores[a[0]]), float(mean_of[a[0]]), k, float((sum(near) - k * mean) / (spread * math.sqrt(k * (n - k) / (n - 1))))))
    assert len({row[3] for row in want}) > 1 and want[-1][3] == 2
    table = spark.createDataFrame(points, "commune_id string, lat double, lon double")
    close(hot_spots.mood_hot_spots(spark.createDataFrame(rows, SCHEMA), table).collect(), want)
    alone = hot_spots.mood_hot_spots(spark.createDataFrame(rows[:1], SCHEMA), table).first()
    assert alone.neighbours == 1 and alone.z is None
    assert hot_spots.mood_hot_spots(spark.createDataFrame([], SCHEMA), table).collect() == []


def test_cheapest_states_equal_all_sequences():
    rng = np.random.default_rng(4)
    for price in (0.0, 1.0, 2.5):
        gain = rng.integers(-3, 4, (7, 60)).astype(float)
        got = bursts.cheapest_states(gain, price)
        for column in range(gain.shape[1]):
            def cost(states):
                starts = sum(b and not a for a, b in zip((0, *states), states, strict=False))
                return starts * price - sum(g for g, s in zip(gain[:, column], states, strict=True) if s), sum(states)
            assert cost(tuple(got[:, column].astype(int))) == min(map(cost, itertools.product((0, 1), repeat=7)))


def test_tag_bursts(spark):
    rows = []
    for day in range(40):
        for i in range(30):
            hot = 12 <= day < 16 and i < 9 or i == day % 30 or i == 7 and day == 25
            rows.append((day * 30 + i, None, None, START.date() + dt.timedelta(days=day), ["Snow", "snow"] if hot else ["all"], None, None, None))
    got = bursts.tag_bursts(spark.createDataFrame(rows + ODD_ROWS[:1], SCHEMA)).collect()
    assert [(r.tag, (r.first_day - START.date()).days, (r.last_day - START.date()).days) for r in got] == [("snow", 12, 15)]
    uses = [sum("Snow" in r[4] for r in rows[30 * d: 30 * d + 30]) for d in range(40)]
    p = sum(uses) / len(rows)
    saved = sum(r * math.log(2) + (30 - r) * math.log((1 - 2 * p) / (1 - p)) for r in uses[12:16])
    assert got[0].posts == sum(uses[12:16]) and got[0].strength == pytest.approx(saved)
    assert bursts.tag_bursts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_mood_shifts(spark, posts):
    rows, table = posts
    want = []
    for canton in ("AA", "BB"):
        days = defaultdict(list)
        for r in rows:
            if r[7] == canton and r[5] is not None and r[3]:
                days[r[3]].append({0.0: 0.7, 1.0: 0.3, 2.0: 0.0}[r[5]])
        dates = sorted(days)
        values = [v for d in dates for v in days[d]]
        price = 2 * np.var(values) * math.log(len(values))
        best = [(0.0, 0, [])]  # cheapest cut of the first days
        for end in range(1, len(dates) + 1):
            options = []
            for first in range(end):
                part = [v for d in dates[first:end] for v in days[d]]
                cost, periods, starts = best[first]
                options.append((round(cost + np.var(part) * len(part) + price, 9), periods + 1, [*starts, first]))
            best.append(min(options))
        starts = best[-1][2]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(dates)], strict=True), 1):
            part = [v for d in dates[a:b] for v in days[d]]
            want.append((canton, k, dates[a], dates[b - 1], len(part), sum(part) / len(part)))
    assert len(want) > 2
    close(mood_shifts.mood_shift_periods(table).collect(), want)


def test_equal_cuts_prefer_few_periods_then_early_ones():
    one = np.ones(4, int)
    assert mood_shifts.cut_days(one, 0.7 * one, 0.49 * one) == [0]
    assert mood_shifts.cut_days(np.array([1]), np.array([0.3]), np.array([0.09])) == [0]


def test_tag_rules(spark, posts):
    rows, table = posts
    sets = [s for r in rows if (s := lowered(r[4]))]
    for support in (1000, 40):
        count = Counter(c for s in sets for k in range(1, len(s) + 1) for c in itertools.combinations(sorted(s), k))
        want = []
        for tags, n in count.items():
            for then in tags if len(tags) > 1 else ():
                given = tuple(t for t in tags if t != then)
                if n * support >= len(sets) and 5 * n >= count[given] and n * len(sets) > count[given] * count[then,]:
                    want.append((given, then, n, n / count[given], n * len(sets) / (count[given] * count[then,])))
        assert want
        close(tag_rules.tag_rules(table, support).collect(), want)


def test_frequent_sets_grow_only_from_frequent_tags(spark):
    rng = random.Random(8)
    sets = [rng.sample("abcdefgh", rng.randrange(1, 7)) + [f"rare{i}"] for i in range(300)]
    count = Counter(c for s in sets for k in range(1, 8) for c in itertools.combinations(sorted(s), k))
    found = tag_rules.frequent_sets(spark.createDataFrame([(s,) for s in sets], "items array<string>"), 20).collect()
    assert {tuple(r.tags): r.freq for r in found} == {tags: n for tags, n in count.items() if n >= 20}
    assert len(found) == len({tuple(r.tags) for r in found})


def test_account_routes(spark, posts):
    rows, table = posts
    by_author = defaultdict(list)
    for r in rows:
        if r[1] and r[2] and r[6]:
            by_author[r[1]].append((r[2], r[0], r[6]))
    taken = defaultdict(list)
    for author, own in by_author.items():
        trips, last = [], None
        for at, _, place in sorted(own):
            if last is None or at - last > dt.timedelta(hours=24):
                trips.append([])
            if not trips[-1] or trips[-1][-1] != place:
                trips[-1].append(place)
            last = at
        for trip in trips:
            for i, j in itertools.combinations(range(len(trip) + 1), 2):
                if 2 <= j - i <= 40:
                    taken[tuple(trip[i:j])].append(author)
    want = {(route, len(set(a)), len(a)) for route, a in taken.items() if len(set(a)) > 1}
    assert max(len(r[0]) for r in want) > 3
    assert {(tuple(r.route), r.accounts, r.times) for r in routes.account_routes(table).collect()} == want


def test_guessed_regions(spark, posts):
    rows, table = posts
    names = spark.createDataFrame([("zurich", "1", "AA", 1)], "name string, commune_id string, canton string, priority long")
    cleaned = [(r[0], r[7], lowered(r[4]) - {"zurich"}) for r in rows]
    held = {c: Counter(t for _, canton, tags in cleaned if canton == c for t in tags) for c in ("AA", "BB")}
    placed = Counter(c for _, c, _ in cleaned if c)
    known = set(held["AA"]) | set(held["BB"])
    want = []
    for post, canton, tags in cleaned:
        if canton is None and tags & known:
            weight = {c: placed[c] / placed.total() * math.prod((held[c][t] + 1) / (held[c].total() + len(known)) for t in tags & known) for c in held}
            best = max(sorted(weight), key=weight.get)
            want.append((post, best, weight[best] / sum(weight.values())))
    assert want
    close(region_guess.guess_unplaced_regions(table, names).collect(), want)
    assert region_guess.guess_unplaced_regions(table.where("canton IS NULL"), names).collect() == []


def test_accounts_by_period(spark, posts):
    rows, table = posts
    months = sorted({f"{r[3]:%Y-%m}" for r in rows if r[1] and r[3] and r[7]})
    want = {(c, a, b): len({r[1] for r in rows if r[1] and r[3] and r[7] == c and a <= f"{r[3]:%Y-%m}" <= b})
            for c in ("AA", "BB") for a in months for b in months if a <= b}
    got = {tuple(r)[:3]: r.est_accounts for r in account_spans.accounts_by_period(account_spans.account_summaries(table)).collect()}
    assert len(months) == 3 and got == {k: n for k, n in want.items() if n}
