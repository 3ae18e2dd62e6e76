"""What followed signals and storms, against searches through all rows."""

import datetime as dt
import random
from statistics import fmean

import pytest

from galecast.operators import aftermath
from galecast.operators.proximity import proximity_pairs

DAY = dt.timedelta(1)
SIGNALS = "signal_id long, created_at timestamp, signal string, probability double, threshold double, features string"


@pytest.fixture(scope="module")
def series():
    """Made-up weekly prices with gaps, one series with a single price."""
    rng = random.Random(6)
    found = {"LONE": {dt.date(2030, 3, 4): 2.0}}
    for name in ("A", "B", "C"):
        start = dt.date(2030, 1, rng.choice([7, 8, 21]))
        found[name] = {start + 7 * k * DAY + rng.choice([0, 0, 0, 0, 1]) * DAY: round(rng.uniform(2, 2.3), 3)
                       for k in range(60) if rng.random() > 0.15}
    return found


@pytest.fixture(scope="module")
def prices(spark, series):
    rows = [(name, day, usd, "gulf") for name, own in series.items() for day, usd in own.items()]
    return spark.createDataFrame(rows, "series string, period date, price_usd double, region string")


@pytest.fixture(scope="module")
def signals():
    rng = random.Random(7)
    rows = []
    for k in range(150):
        created = dt.datetime(2029, 12, 20) + dt.timedelta(hours=rng.randrange(0, 24 * 480, 12))
        rows.append((k, created, rng.choice(["BUY", "WAIT", "WAIT", "HOLD", "buy"]), rng.choice([None, 0.5, 0.9]), 0.65, None))
    return rows + [(1000 + r[0], *r[1:]) for r in rows[:40]]  # replays


def distinct(signals):
    first = {}
    for row in sorted(signals):
        first.setdefault(row[1:], row)
    return [r for r in first.values() if r[2] in ("BUY", "WAIT")]


def changes(own):
    days = sorted(own)
    return {day: (own[day] - own[before]) / own[before] if before else None for day, before in zip(days, [None, *days])}


def near(got, want):
    """Rows are equal, but for the last digits of numbers."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert [x is None for x in got[key]] == [x is None for x in row], key
        assert [x for x in got[key] if x is not None] == pytest.approx([x for x in row if x is not None], rel=1e-9, abs=1e-9), key


def test_outcome_of_each_signal(spark, series, prices, signals):
    want = {}
    for key, created, signal, probability, *_ in distinct(signals):
        for name, own in series.items():
            period = min((d for d in own if created.date() < d <= created.date() + 7 * DAY), default=None)
            change = changes(own)[period] if period else None
            spiked = None if change is None else change > 0.03
            want[key, name] = (created, signal, probability, period, change, spiked, None if spiked is None else spiked == (signal == "BUY"))
    got = aftermath.signal_outcome(spark.createDataFrame(signals, SIGNALS), prices)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want
    assert {r[5] for r in want.values()} == {True, False, None}


def test_savings_of_following_signals(spark, series, prices, signals):
    want = {}
    for name, own in series.items():
        weeks = []
        for day, usd in own.items():
            force = [(r[1], r[0], r[2]) for r in distinct(signals) if day - 6 * DAY <= r[1].date() <= day]
            if force and day + 7 * DAY in own:
                weeks.append((max(force)[2], own[day + 7 * DAY], own[day + 7 * DAY] - usd))
        if weeks:
            saved, cost = sum(g for s, _, g in weeks if s == "BUY"), sum(n for _, n, _ in weeks)
            want[name] = (len(weeks), sum(s == "BUY" for s, _, _ in weeks), cost, saved, sum(g for _, _, g in weeks if g > 0), saved / cost)
    got = aftermath.purchase_savings(spark.createDataFrame(signals, SIGNALS), prices)
    near({r.series: tuple(r)[1:] for r in got.collect()}, want)


@pytest.fixture(scope="module")
def contacts():
    rng = random.Random(9)
    days = [dt.datetime(2029, 12, 25) + dt.timedelta(hours=rng.randrange(0, 24 * 450, 6)) for _ in range(60)]
    return {f"S{k}": day for k, day in enumerate(days + days[:5])}


def test_weeks_from_contact_to_the_next_spike(spark, series, prices, contacts):
    want = {}
    monday = lambda day: day - day.weekday() * DAY
    for storm, contact in contacts.items():
        for name, own in series.items():
            if min(own) <= contact.date():
                spike = min((d for d, c in changes(own).items() if c is not None and c > 0.03 and d > contact.date()), default=None)
                want[storm, name] = (contact, spike, spike and (monday(spike) - monday(contact.date())).days // 7)
    got = aftermath.spike_lead_time(spark.createDataFrame(list(contacts.items()), "storm_id string, first_contact timestamp"), prices)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


def test_price_moves_after_storms(spark, series, prices, contacts):
    want = {}
    for name, own in series.items():
        bases = [max((d for d in own if c.date() - 6 * DAY <= d <= c.date()), default=None) for c in contacts.values()]
        for k in range(1, 9):
            move = {d: (own[d + 7 * k * DAY] - own[d]) / own[d] for d in own if d + 7 * k * DAY in own}
            after = [move[b] for b in bases if b in move]
            if after:
                want[name, k] = (len(after), fmean(after), fmean(move.values()))
    got = aftermath.storm_price_response(spark.createDataFrame(list(contacts.items()), "storm_id string, first_contact timestamp"), prices)
    near({tuple(r)[:2]: tuple(r)[2:] for r in got.collect()}, want)


POINTS = "storm_id string, pub_date timestamp, lat double, lon double"


def made_up_tracks():
    rng = random.Random(3)
    rows = []
    for k in range(50):
        at, lat, lon = dt.datetime(2029, 1, 1) + dt.timedelta(days=12 * rng.randrange(40)), rng.uniform(24, 30), rng.uniform(-96, -84)
        for hour in range(0, 6 * rng.randint(1, 25), 6):
            rows.append((f"S{k}", at + dt.timedelta(hours=hour), lat, lon) if rng.random() > 0.05 else (f"S{k}", at + dt.timedelta(hours=hour), None, lon))
            lat, lon = lat + rng.uniform(-0.8, 1), lon + rng.uniform(-1, 0.8)
    return rows
