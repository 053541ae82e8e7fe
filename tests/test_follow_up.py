"""Similar items, redelivered events, session steps and the resumable consumer on
rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import json
import random
import threading
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickwise import jobs
from clickwise.operators import events as evops
from clickwise.operators import trailing
from clickwise.operators.ratings import counted_pair_ratings
from clickwise.operators.similar_items import similar_items
from clickwise.operators.windows import session_funnel
from clickwise.plans import consumer
from clickwise.session import work_dir
from clickwise.sources.messages import MESSAGE_SCHEMA
from tests.oracle import norm

START = dt.datetime(2024, 3, 4)


def _similar(pairs: set, k: int) -> set:
    users = defaultdict(set)
    for user, item in pairs:
        users[item].add(user)
    found = set()
    for item, own in users.items():
        others = [(-Fraction(len(own & u), len(own | u)), other, len(own & u)) for other, u in users.items() if other != item and own & u]
        found |= {(item, other, rank, common, -float(share)) for rank, (share, other, common) in enumerate(sorted(others)[:k], 1)}
    return found


@pytest.mark.parametrize(("active_items", "active_users"), [(500, 8), (10, 8), (10, 2), (0, 5)])
def test_similar_items_match_brute_force(spark, active_items, active_users):
    rng = random.Random(4)
    pairs = {(rng.randrange(60), int(rng.paretovariate(0.7)) % 90) for _ in range(300)}
    # Very active users; some items have no other user.
    pairs |= {(user, item) for user in (100, 101, 102) for item in range(user - 60, 150) if rng.random() < 0.7}
    pairs.add((200, 999))
    df = spark.createDataFrame(sorted(pairs), "user_id int, item_id int")
    found = {tuple(r) for r in similar_items(df, 3, active_items, active_users).collect()}
    assert found == _similar(pairs, 3)


def test_similar_items_of_an_empty_table(spark):
    assert similar_items(spark.createDataFrame([], "user_id int, item_id int")).count() == 0


def _messages(spark, events: list[dict], times: list[int] | None = None):
    """Made-up events as topic messages, spread over two partitions by user."""
    rows = []
    for i, e in enumerate(events):
        value = json.dumps({"event_time": f"{START + dt.timedelta(seconds=e['at']):%Y-%m-%dT%H:%M:%S}Z", **{k: v for k, v in e.items() if k != "at"}}).encode()
        rows.append((str(e["user_id"]).encode(), value, "user-events", e["user_id"] % 2, i, START + dt.timedelta(seconds=times[i] if times else i)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_redelivered_events_count_once(spark):
    view = {"user_id": 1, "item_id": 5, "event_type": "view", "at": 0}
    events = [
        {**view, "event_id": "a"}, {**view, "event_id": "a", "event_type": "purchase"}, {**view, "event_id": "A"},
        view, view, {**view, "event_id": "b", "item_id": None}, {**view, "event_id": "b"},
    ]
    messages = _messages(spark, events, times=[9, 3, 4, 5, 6, 7, 8])
    kept = evops.first_deliveries(messages)
    assert sorted(r["offset"] for r in kept.collect()) == [1, 2, 3, 4, 5]
    (rated,) = counted_pair_ratings(kept).collect()
    assert (rated.rating, rated.is_positive, rated.events) == (5.0, 1, 4)
    assert evops.first_deliveries(messages.where("false")).count() == 0


def test_session_steps(spark):
    def visit(name, *steps):
        return [{"user_id": 1, "session_id": name, "event_type": kind, "at": at} for kind, at in steps]

    events = [
        *visit("all", ("purchase", 40), ("view", 5), ("click", 3), ("click", 9), ("add_to_cart", 20), ("purchase", 10), ("view", 5)),
        *visit("skips", ("purchase", 4), ("view", 1)),
        *visit("none", ("search", 4), ("View", 5)),
        *visit(None, ("view", 4)),
    ]
    found = {r.session_id: tuple(r)[2:] for r in session_funnel(evops.accepted_events(_messages(spark, events))).collect()}
    second = 1_000_000
    assert found == {
        "all": ("purchase", 4 * second, 17 * second, 20 * second),
        "skips": ("purchase", None, None, None),
        "none": (None, None, None, None),
    }


def _rows(df) -> dict:
    return {r.user_id: norm(r) for r in df.collect()}


def test_consumer_resumes_from_its_last_save(spark, sf0001, monkeypatch):
    """Interrupted within a micro-batch, between micro-batches and by a failure
    after a save, the state ends up as if nothing had happened."""
    messages = jobs._messages(spark, sf0001)
    first = jobs._table(spark, sf0001, "consumer_state")
    topic = work_dir(spark, "topic")
    half = messages.selectExpr("percentile(offset, 0.5)").first()[0]
    messages.where(f"offset <= {half}").coalesce(1).write.parquet(topic)
    path, checkpoint = work_dir(spark, "versions"), work_dir(spark, "checkpoint")

    def run(stop=None):
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic)
        return consumer.run_resumable_consumer(stream, first, path, checkpoint, save_every=100, stop=stop)

    computed, step = [], consumer._next_state

    def interrupted(accepted, state, lateness_us):
        computed.append(1)
        if len(computed) == 2:
            stop.set()
        if len(computed) == 4:
            raise OSError("made-up failure of the machine")
        return step(accepted, state, lateness_us)

    monkeypatch.setattr(consumer, "_next_state", interrupted)
    stop = threading.Event()
    with pytest.raises(consumer.ConsumerInterrupted):
        run(stop)
    assert len(consumer.saved_versions(spark, path)) == 2
    with pytest.raises(Exception, match="made-up failure"):
        run()
    assert len(consumer.saved_versions(spark, path)) == 3
    run()
    versions = consumer.saved_versions(spark, path)
    assert {batch for batch, _ in versions} == {0} and len(versions) > 3

    # Each save is the state after the messages up to its position.
    saved = consumer.read_version(spark, path, versions[1])
    last = max((r.last_partition, r.last_offset) for r in saved.where("last_offset is not null").collect())
    seen = evops.accepted_events(messages.where(f"offset <= {half} and (partition < {last[0]} or partition = {last[0]} and offset <= {last[1]})"))
    assert _rows(saved.drop("last_partition", "last_offset")) == _rows(trailing.user_state_snapshot(seen, first))

    messages.where(f"offset > {half}").coalesce(1).write.mode("append").parquet(topic)
    final = run()
    accepted = evops.accepted_events(messages)
    assert _rows(final.drop("last_partition", "last_offset")) == _rows(trailing.user_state_snapshot(accepted, first))
    newest = {r.user_id: (r.p.partition, r.p.offset) for r in accepted.groupBy("user_id").agg(F.max(F.struct("partition", "offset")).alias("p")).collect()}
    assert {r.user_id: (r.last_partition, r.last_offset) for r in final.collect() if r.last_offset is not None} == newest


def test_saves_between_whole_ones_hold_the_state_at_their_position(spark, sf0001, monkeypatch):
    """With more users than events between saves, the whole state is computed less
    often than it is saved, and every save still gives it."""
    messages, first = jobs._messages(spark, sf0001), jobs._table(spark, sf0001, "consumer_state")
    topic, path = work_dir(spark, "topic"), work_dir(spark, "versions")
    messages.coalesce(1).write.parquet(topic)
    computed, step = [], consumer._next_state
    monkeypatch.setattr(consumer, "_next_state", lambda *args: computed.append(1) or step(*args))
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic)
    final = consumer.run_resumable_consumer(stream, first, path, work_dir(spark, "checkpoint"), save_every=15)
    versions = consumer.saved_versions(spark, path)
    assert len(versions) > 30 and len(computed) < len(versions) / 2

    accepted = evops.accepted_events(messages)
    assert _rows(final.drop("last_partition", "last_offset")) == _rows(trailing.user_state_snapshot(accepted, first))
    for version in versions[2:12:7]:
        saved = consumer.read_version(spark, path, version)
        last = max((r.last_partition, r.last_offset) for r in saved.where("last_offset is not null").collect())
        seen = accepted.where(f"partition < {last[0]} or partition = {last[0]} and offset <= {last[1]}")
        assert seen.count() >= 15 * (version[1] + 1)
        assert _rows(saved.drop("last_partition", "last_offset")) == _rows(trailing.user_state_snapshot(seen, first))
