"""Which polled plays a load adds, checked against a direct simulation.

Random polls (made up for the test) carry repeated seconds, late plays,
invalid times and redelivered polls. The simulation loads them one poll at a
time in poll order, or the whole batch at once, exactly as the load is
specified; the Spark operator must add the same plays.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import feed as feed_ops
from encore.operators import incremental

BASE = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def _text(second: int, rng) -> str:
    moment = BASE + timedelta(seconds=second)
    fraction = rng.choice(["", ".1", ".999", ".123456"])
    return moment.strftime("%Y-%m-%dT%H:%M:%S") + fraction + "Z"


def _random_case(seed: int, days: int = 1):
    rng = random.Random(seed)
    span = 400 if days == 1 else days * 86400
    stored = {(u, s) for u in (1, 2, 3) for s in rng.sample(range(0, span), 5)}
    if days > 1:
        # Listener 3 has only old stored plays; listener 5 sends only old ones.
        stored = {(u, s) for u, s in stored if u != 3} | {(3, s) for s in rng.sample(range(0, 86400), 3)}
    polls = []
    for poll_id in range(1, 13):
        user = rng.choice((1, 2, 3, 4))
        items = []
        for _ in range(rng.randint(0, 6)):
            if rng.random() < 0.15:
                items.append(rng.choice([None, "junk", "2024-02-30T00:00:00Z"]))
            elif days > 1:
                items.append(_text(rng.randint(0, days * 86400 + 500), rng))
            else:
                items.append(_text(rng.randint(0, 500), rng))
        polled = BASE + timedelta(hours=1, minutes=rng.randint(0, 5))
        polls.append((poll_id, user, polled, items))
    if days > 1:
        polls.append((99, 5, BASE + timedelta(days=days), [_text(rng.randint(0, 86400), rng) for _ in range(3)]))
        polls.append((98, 3, BASE + timedelta(days=days), [_text(rng.randint(0, 2 * 86400), rng) for _ in range(4)]))
    polls.append(polls[rng.randrange(len(polls))])
    return stored, polls


def _second(text):
    if text is None or text == "junk" or text.startswith("2024-02-30"):
        return None
    moment = datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    return int((moment - BASE).total_seconds())


def _simulate(stored, polls, late, per_poll):
    unique = {p[0]: p for p in polls}.values()
    ordered = sorted(unique, key=lambda p: (p[2], p[0]))
    present = set(stored)
    marks = {}
    for user, second in stored:
        marks[user] = max(marks.get(user, second), second)
    added = set()
    if per_poll:
        for poll_id, user, _, items in ordered:
            mark = marks.get(user)
            seen = set()
            newest = None
            for text in items:
                second = _second(text)
                if second is None or second in seen:
                    continue
                seen.add(second)
                newest = second if newest is None else max(newest, second)
                if (user, second) in present or (late == "drop" and mark is not None and second <= mark):
                    continue
                added.add((user, second))
            present |= {(user, s) for s in seen}
            if newest is not None:
                marks[user] = newest if mark is None else max(mark, newest)
        return added
    seen = set()
    for poll_id, user, _, items in ordered:
        for text in items:
            second = _second(text)
            if second is None or (user, second) in seen:
                continue
            seen.add((user, second))
            if (user, second) in present:
                continue
            if late == "drop" and user in marks and second <= marks[user]:
                continue
            added.add((user, second))
    return added


def _frames(spark, stored, polls):
    history = spark.createDataFrame(
        [(u, BASE + timedelta(seconds=s), (BASE + timedelta(seconds=s)).date()) for u, s in stored],
        "user_id long, played_at timestamp, play_date date",
    )
    rows = [
        (pid, user, polled, [(text, ("t", "T", 1000, [])) for text in items])
        for pid, user, polled, items in polls
    ]
    feed = spark.createDataFrame(rows, schemas.PLAY_FEED)
    plays = feed_ops.valid_plays(feed_ops.as_feed_items(feed_ops.scan_play_feed(feed)))
    return history, plays


@pytest.mark.parametrize("seed,days", [(11, 1), (12, 1), (13, 1), (14, 1), (21, 4), (22, 6), (23, 3)])
@pytest.mark.parametrize("late,per_poll", [("drop", False), ("keep", False), ("drop", True)])
def test_load_adds_what_the_simulation_adds(spark, seed, days, late, per_poll):
    stored, polls = _random_case(seed, days)
    history, plays = _frames(spark, stored, polls)
    added = incremental.plays_to_add(plays, history, late=late, per_poll=per_poll)
    got = {
        (r.user_id, r.s) for r in added.select("user_id", (F.unix_seconds("played_at") - int(BASE.timestamp())).alias("s")).collect()
    }
    assert got == _simulate(stored, polls, late, per_poll)
