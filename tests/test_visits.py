"""Visits from events that arrive late, twice and in pieces; all events are made up."""

from __future__ import annotations

import datetime as dt
import random

from salesmart.streaming.visits import EVENT_SCHEMA, events_without_visit, start_visits, stored_visits


def by_hand(events):
    placed = {}
    for event in set(events):
        if event[1] is not None and event[2] is not None:
            placed.setdefault(event[2], []).append(event)
    out = []
    for user, own in placed.items():
        own.sort(key=lambda e: e[1])
        runs = [[own[0]]]
        for before, event in zip(own, own[1:]):
            if event[1] - before[1] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(event)
        for run in runs:
            bought = [e[4] or 0.0 for e in run if e[3] == "purchase"]
            out.append((user, run[0][1], run[-1][1], len(run), len(bought), sum(bought)))
    return sorted(out)


def test_late_and_repeated_events(spark, scratch):
    rng = random.Random(9)
    # Times around midnight, some exactly half an hour apart.
    at = lambda: dt.datetime(2024, 3, 1, 20) + dt.timedelta(minutes=10 * rng.randrange(150))
    kinds = ["view", "purchase", "Purchase", None]
    events = [(i // 2, at(), rng.randrange(8), rng.choice(kinds), rng.choice([1.5, 2.0, None]), None) for i in range(300)]
    events += [(1, None, 3, "view", 1.0, "p"), (1, at(), None, "purchase", 1.0, "p")]
    arrivals = [rng.sample(events, 60) for _ in range(3)] + [events[::2], events[1::2]]
    seen = []
    for n, arrived in enumerate(arrivals):
        spark.createDataFrame(arrived, EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/events/{n}")
        seen += arrived
        if n in (1, 2, 4):
            # Each stream goes on where the last one stopped, with one or two files to take in.
            source = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/events/*")
            start_visits(source, f"{scratch}/state", f"{scratch}/progress").awaitTermination()
            assert sorted(map(tuple, stored_visits(spark, f"{scratch}/state").collect())) == by_hand(seen)
    assert events_without_visit(spark, f"{scratch}/state").count() == 2
