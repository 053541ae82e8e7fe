"""Behaviour that must not depend on table layout, session settings or the size
of the cluster, and streams that run side by side."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
import time

import pytest

from clickwise import jobs, session
from clickwise.operators import events as evops
from clickwise.operators import trailing as tr
from clickwise.operators import windows as wn
from clickwise.plans import consumer
from clickwise.sources.interactions import scan_interactions
from clickwise.sources.messages import keyed_messages
from clickwise.streaming import capture
from clickwise.streaming.trailing import _update

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    """The stored messages and state as folders of several part files."""
    base = tempfile.mkdtemp(prefix="clickwise-folders-")
    for name in ("event_messages", "consumer_state"):
        spark.read.parquet(jobs.table_path(sf0001, name)).repartition(5).write.parquet(jobs.table_path(base, name))
    return base


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_read_tables_of_several_files(spark, folders, sf0001):
    want = spark.read.parquet(jobs.table_path(sf0001, "event_messages"))
    assert same_rows(jobs.message_stream_read(spark, folders), want)
    assert same_rows(jobs.interaction_capture_stream(spark, folders), jobs.interaction_projection(spark, sf0001))
    assert not jobs.window_feature_stream(spark, folders).isEmpty()
    rows = {r["query"]: r["rows"] for r in jobs.dual_stream_job(spark, folders).collect()}
    assert rows["interactions"] == want.count() and rows["window_features"] > 0
    # All files arrive in one micro-batch, so arrival order is kept.
    assert same_rows(jobs.trailing_counts_stream(spark, folders), jobs.trailing_event_counts(spark, sf0001))


def test_consumer_saves_state_rejects_and_late_events(spark, folders, sf0001):
    base = tempfile.mkdtemp(prefix="clickwise-consumer-")
    paths = consumer.ConsumerPaths(*(os.path.join(base, x) for x in ("counts", "late", "rejects", "state", "c1", "c2")))
    consumer.run_trailing_consumer(jobs._message_stream(spark, folders), jobs._saved_state_stream(spark, folders), paths)
    messages = jobs._messages(spark, sf0001)
    saved = spark.read.parquet(jobs.table_path(sf0001, "consumer_state"))
    state = spark.read.parquet(paths.state)
    want = jobs.resumed_state_snapshot(spark, sf0001)
    assert state.count() == want.count()
    assert same_rows(state.select("user_id", "max_event_time", "watermark", "views_5m"), want.select("user_id", "max_event_time", "watermark", "views_5m"))
    assert same_rows(spark.read.parquet(paths.rejects), evops.rejected_messages(messages))
    late = spark.read.parquet(paths.late).drop("batch_id")
    assert same_rows(late, tr.per_user_late_events(evops.accepted_events(messages), saved))


def test_one_stream_that_fails_or_stops_ends_the_other(spark):
    def rate():
        return spark.readStream.format("rate").load()

    def fail(df, batch_id):
        if df.count() >= 0:
            raise ValueError("made to fail")

    steady = rate().writeStream.format("noop").start()
    broken = rate().writeStream.foreachBatch(fail).start()
    with pytest.raises(Exception, match="made to fail"):
        capture.run_together([steady, broken], drain=False)
    assert not steady.isActive
    # A query that ended earlier in the session doesn't end the wait.
    running = [rate().writeStream.format("noop").start() for _ in range(2)]
    spark.sparkContext._jvm.java.lang.Thread.sleep(500)
    assert all(q.isActive for q in running)
    running[0].stop()
    capture.run_together(running, drain=False)
    assert not running[1].isActive


class _State:
    exists = False

    def update(self, value):
        self.value = value


def test_trailing_state_takes_linear_time():
    import pandas as pd

    def seconds(n):
        rows = pd.DataFrame({"src": 1, "partition": 0, "offset": range(n), "event_type": "view", "t": range(n), "saved_max": None, "saved_types": None, "saved_times": None})
        start = time.process_time()
        out = next(_update(10**9, 0)((1,), iter([rows]), _State()))
        assert out["views_5m"].tolist() == list(range(1, n + 1))
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.004)


def test_users_with_few_events_take_few_steps():
    import pandas as pd

    rows = pd.DataFrame({"src": 1, "partition": 0, "offset": range(3), "event_type": "view", "t": range(3), "saved_max": None, "saved_types": None, "saved_times": None})
    update, calls = _update(10**9, 0), 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    profile = sys.getprofile()
    sys.setprofile(count)
    try:
        (out,) = update((1,), iter([rows[2:], rows[:2]]), _State())
    finally:
        sys.setprofile(profile)
    assert out["offset"].tolist() == [0, 1, 2] and out["views_5m"].tolist() == [1, 2, 3]
    assert calls < 2500


@pytest.mark.parametrize("text", ['{"a":1} more', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1},"end":1}', "", "{bad"])
def test_text_after_the_object_is_rejected(spark, text):
    row = (None, bytearray(text.encode()), "t", 0, 1, dt.datetime(2024, 1, 1, tzinfo=UTC))
    messages = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    assert evops.rejected_messages(messages).first()["reason"] == "payload"


def test_published_times_do_not_depend_on_the_session(spark):
    event = ("e", 1, 2, "view", dt.datetime(2024, 3, 10, 2, 30, tzinfo=UTC), None, None, "s")
    schema = "event_id string, user_id int, item_id int, event_type string, event_time timestamp, device string, country string, session_id string"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = keyed_messages(spark.createDataFrame([event], schema)).first()["value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert b'"event_time":"2024-03-10T02:30:00.000000Z"' in bytes(value)


def test_sessions_and_freshness(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", "view", t), (1, "a", "View", t + dt.timedelta(seconds=9)), (1, None, "click", t), (2, "a", "click", t)]
    events = spark.createDataFrame(rows, "user_id int, session_id string, event_type string, event_time timestamp")
    got = {(r.user_id, r.session_id): (r.length_us, r.events, r.views, r.clicks) for r in wn.session_activity(events).collect()}
    assert got == {(1, "a"): (9_000_000, 2, 1, 0), (2, "a"): (0, 1, 0, 1)}
    windows = spark.createDataFrame([(1, (t, t + dt.timedelta(seconds=4))), (3, (t, t))], "user_id bigint, window struct<start:timestamp,end:timestamp>")
    assert {(r.user_id, r.lag_us) for r in wn.feature_freshness(events, windows).collect()} == {(1, 5_000_000), (2, None)}


def test_messages_to_evaluation_equals_training_on_stored_rows(spark, sf0001):
    r = jobs.messages_to_evaluation(spark, sf0001).first()
    assert r.total_interactions == jobs._table(spark, sf0001, "event_messages").transform(evops.interaction_rows).dropna().count()


def test_intermediate_tables_can_be_removed(spark):
    df = session.materialize(spark.range(5).toDF("n"))
    path = df.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path) and session.remove_intermediates(spark) >= 1
    assert not os.path.exists(path)


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session)
