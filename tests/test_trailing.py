"""Per-user watermark and trailing counts: hand-built edge cases, a brute-force
replay of the consumer on stored messages, and stream against batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickwise import jobs
from clickwise.operators import events as evops
from clickwise.operators import trailing as tr
from clickwise.sources.messages import MESSAGE_SCHEMA, read_message_stream
from clickwise.streaming import trailing as strail

COUNTS = ["views_5m", "clicks_5m", "searches_5m", "add_to_carts_5m", "purchases_5m"]
T0 = dt.datetime(2024, 1, 1)

# (offset, user, type, seconds after T0, late, counts)
CASE = [
    (1, 1, "view", 0, False, (1, 0, 0, 0, 0)),
    (2, 1, "click", 60, False, (1, 1, 0, 0, 0)),
    (3, 1, "search", 30, False, (1, 1, 1, 0, 0)),
    (4, 1, "purchase", 29.999999, True, (1, 1, 1, 0, 0)),
    (5, 2, "view", 0, False, (1, 0, 0, 0, 0)),
    (6, 1, "add_to_cart", 300, False, (1, 1, 1, 1, 0)),
    (7, 1, "error", 300.000001, False, (0, 1, 1, 1, 0)),
    (8, 1, "purchase", 1200, False, (0, 0, 0, 0, 1)),
]


def _events(spark, rows=CASE):
    data = [(0, o, u, ty, T0 + dt.timedelta(seconds=s)) for o, u, ty, s, _, _ in rows]
    return spark.createDataFrame(data, "partition int, offset bigint, user_id int, event_type string, event_time timestamp")


def test_edge_cases(spark):
    got = {r.offset: r for r in tr.trailing_event_counts(_events(spark)).collect()}
    for o, _, _, _, late, counts in CASE:
        assert got[o].is_late == late, o
        assert tuple(got[o][c] for c in COUNTS) == counts, o


def test_edge_cases_stream_function(spark):
    base = tempfile.mkdtemp(prefix="clickwise-edge-")
    ev = _events(spark)
    for o, *_ in CASE:
        ev.where(F.col("offset") == o).write.parquet(os.path.join(base, f"in/batch{o:02d}"))
    stream = spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", "1").parquet(os.path.join(base, "in/batch*"))
    q = (
        strail.trailing_counts_stream(stream).writeStream.format("parquet")
        .option("path", os.path.join(base, "out")).option("checkpointLocation", os.path.join(base, "ckpt"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = {r.offset: r for r in spark.read.parquet(os.path.join(base, "out")).collect()}
    for o, _, _, _, late, counts in CASE:
        assert got[o].is_late == late and tuple(got[o][c] for c in COUNTS) == counts, o


def test_watermark_and_late_rows(spark):
    wm = {r.offset: r for r in tr.per_user_watermark(_events(spark)).collect()}
    assert wm[3].max_event_time == T0 + dt.timedelta(seconds=60)
    assert wm[5].max_event_time == T0  # users are independent
    late = tr.per_user_late_events(_events(spark)).collect()
    assert [(r.offset, r.lateness_us) for r in late] == [(4, 1)]


def test_small_blocks_give_the_same_rows(spark, sf001):
    acc = evops.accepted_events(jobs._messages(spark, sf001))
    a = tr.trailing_event_counts(acc)
    b = tr.trailing_event_counts(acc, arrival_block=256, time_block_us=5_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _replay(acc: pd.DataFrame, saved: pd.DataFrame | None):
    """The consumer's state machine, event by event, in arrival order."""
    w, late_by = pd.Timedelta(minutes=5), pd.Timedelta(seconds=30)
    types = ["view", "click", "search", "add_to_cart", "purchase"]
    state = {}
    if saved is not None:
        for r in saved.itertuples():
            state[int(r.user_id)] = [pd.Timestamp(r.max_event_time), [(e["event_type"], pd.Timestamp(e["event_time"])) for e in r.events]]
    out = {}
    for r in acc.sort_values(["partition", "offset"]).itertuples():
        s = state.setdefault(int(r.user_id), [None, []])
        t = pd.Timestamp(r.event_time)
        if s[0] is None or t > s[0]:
            s[0] = t
        late = t < s[0] - late_by
        if not late:
            s[1] = sorted(s[1] + [(r.event_type, t)], key=lambda e: e[1])
            s[1] = [e for e in s[1] if e[1] >= s[0] - w]
        out[(r.partition, r.offset)] = (s[0], late, tuple(sum(e[0] == ty for e in s[1]) for ty in types))
    return out, state


@pytest.mark.parametrize("resume", [False, True])
def test_matches_replay_on_stored_messages(spark, sf001, resume):
    acc = evops.accepted_events(jobs._messages(spark, sf001))
    saved = spark.read.parquet(os.path.join(sf001, "consumer_state.parquet")) if resume else None
    want, state = _replay(acc.toPandas(), saved.toPandas() if resume else None)
    got = tr.trailing_event_counts(acc, saved).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert (pd.Timestamp(r.max_event_time), bool(r.is_late), tuple(getattr(r, c) for c in COUNTS)) == want[(r.partition, r.offset)]
    snap = tr.user_state_snapshot(acc, saved).toPandas()
    assert len(snap) == len(state)
    for r in snap.itertuples():
        m, ev = state[int(r.user_id)]
        assert pd.Timestamp(r.max_event_time) == m
        assert [(e["event_type"], pd.Timestamp(e["event_time"])) for e in r.events] == ev


def _write_cuts(spark, sf001, folder, cuts):
    """Stored messages cut into files by offset, one file per micro-batch."""
    msgs = spark.read.parquet(os.path.join(sf001, "event_messages.parquet"))
    bounds = [0, *cuts, 1 << 62]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = msgs.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1)
        part.write.parquet(os.path.join(folder, f"cut{i:03d}"))
    return os.path.join(folder, "cut*")


def test_stream_equals_batch_across_cuts_and_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="clickwise-stream-")
    src_glob = _write_cuts(spark, sf001, base, [20000, 50000, 90000])
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")

    def run(max_files):
        stream = read_message_stream(spark, "parquet", path=src_glob, options={"maxFilesPerTrigger": str(max_files)})
        q = (
            strail.trailing_counts_stream(evops.accepted_events(stream))
            .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()

    run(1)
    # A second start on the same checkpoint finds nothing new and writes nothing twice.
    run(2)
    got = spark.read.parquet(out)
    want = tr.trailing_event_counts(evops.accepted_events(spark.read.schema(MESSAGE_SCHEMA).parquet(src_glob)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
