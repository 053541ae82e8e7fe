"""Stored totals under restarts and late events, exact rankings and the backtest, on
rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import events as evops
from clickwise.operators import ratings as rt
from clickwise.operators import windows as wn
from clickwise.plans import increments
from clickwise.session import work_dir
from clickwise.sources.messages import MESSAGE_SCHEMA
from tests.oracle import spark_rows
from tests.test_follow_up import _messages


def _topic(spark, files: int):
    """Made-up events that arrive out of order, and a folder that gets them file by file."""
    rng = random.Random(7)
    kinds = ["view", "click", "purchase", "scroll"]
    events = [
        {"user_id": rng.randrange(4), "item_id": rng.choice([None, 1, 2, 3]), "event_type": rng.choice(kinds), "at": rng.randrange(2000)}
        for _ in range(60)
    ]
    messages = _messages(spark, events).persist()
    folder = work_dir(spark, "topic")

    def deliver(numbers) -> None:
        for n in numbers:
            messages.where(F.col("offset") % files == n).coalesce(1).write.mode("append").parquet(folder)

    def stream():
        return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    return messages, deliver, stream


def _failing_once(monkeypatch, at: int):
    """Let the ``at``-th micro-batch be stored, and then fail before it is committed."""
    add, calls = increments.StoredTotals.add, []

    def store(self, totals, batch):
        add(self, totals, batch)
        calls.append(batch)
        if len(calls) == at:
            raise OSError("made-up failure of the machine")

    monkeypatch.setattr(increments.StoredTotals, "add", store)
    return calls


def test_ratings_are_updated_once_for_each_message(spark, monkeypatch):
    messages, deliver, stream = _topic(spark, 4)
    accepted = evops.accepted_events(messages)
    history = accepted.where("offset < 20").select(*rt.INTERACTION_COLUMNS)
    path = work_dir(spark, "ratings")
    deliver([0, 1])
    calls = _failing_once(monkeypatch, 3)
    with pytest.raises(Exception, match="made-up failure"):
        increments.update_ratings(history, stream(), path)
    increments.update_ratings(history, stream(), path)
    assert calls.count(1) == 2  # the repeated micro-batch
    deliver([2, 3])
    found = increments.update_ratings(history, stream(), path)
    both = history.unionByName(accepted.select(*rt.INTERACTION_COLUMNS))
    assert spark_rows(found) == spark_rows(rt.pair_ratings(both))


def test_late_events_correct_stored_windows(spark):
    messages, deliver, stream = _topic(spark, 3)
    path = work_dir(spark, "windows")
    for files in ([0], [1, 2], []):
        deliver(files)
        found = increments.corrected_window_features(stream(), path)
    accepted = evops.accepted_events(messages)
    newest = accepted.agg(F.max("event_time")).first()[0]
    finished = wn.sliding_event_counts(accepted).where(F.col("window.end") <= F.lit(newest - dt.timedelta(seconds=30)))
    assert spark_rows(found) == spark_rows(finished)
    assert 0 < found.count() < wn.sliding_event_counts(accepted).count()


def _interactions(spark):
    """Made-up interactions over five weeks; user 0 has used nearly all items, and
    items 50 to 53 were only used by user 1, so that their scores are equal."""
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 29, 12)
    rows = [(0, item, "purchase", start) for item in range(47)] + [(1, item, "view", start) for item in range(50, 54)]
    rows += [
        (rng.randrange(12), rng.randrange(50), rng.choice(["view", "click", "purchase"]), start + dt.timedelta(days=rng.randrange(35)))
        for _ in range(250)
    ]
    return spark.createDataFrame(rows, "user_id int, item_id int, event_type string, event_time timestamp")


def test_features_known_at_the_time(spark):
    at = dt.datetime(2024, 3, 4)
    minute = dt.timedelta(minutes=1)

    def window(user, end, views):
        return (user, end and (end - 5 * minute, end), views, 0, 0, 0, 0)

    features = spark.createDataFrame(
        [window(1, at, 3), window(1, at, 4), window(1, at + 60 * minute, 9), window(1, None, 7), window(2, at + minute, 5)],
        "user_id bigint, window struct<start:timestamp,end:timestamp>, views_5m bigint, clicks_5m bigint, searches_5m bigint, add_to_carts_5m bigint, purchases_5m bigint",
    )
    events = [{"user_id": user, "event_type": "view", "at": second} for user, second in [(1, 29), (1, 30), (1, 3629), (1, 3630), (1, 90_000), (2, 5), (3, 5)]]
    found = wn.point_in_time_features(evops.accepted_events(_messages(spark, events)), features)
    assert [r.views_5m for r in found.orderBy("offset").collect()] == [None, 4, 4, 9, 9, None, None]
