"""ALS invariants, sinks, streams and approximate counts on the stored tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise import jobs
from clickwise.operators import events as evops
from clickwise.operators import ratings as rt
from clickwise.operators import split as sp
from clickwise.operators import windows as wn
from clickwise.sources import interactions as src


@pytest.fixture(scope="module")
def train(spark, sf001):
    split_pairs = sp.split_assignment(rt.pair_ratings(jobs._interactions(spark, sf001))).checkpoint()
    return sp.rating_sets(split_pairs)


def test_scan_fails_without_data_files(spark):
    empty = tempfile.mkdtemp(prefix="clickwise-empty-")
    with pytest.raises(src.NoDataError):
        src.scan_interactions(spark, empty)


def test_row_ids_are_unique(spark, sf001):
    df = jobs.interaction_row_id(spark, sf001)
    assert df.select("event_id").distinct().count() == df.count() == jobs.interaction_clean(spark, sf001).count()


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    exact = jobs.dataset_stats(spark, sf001).first()
    approx = jobs.dataset_stats_approx(spark, sf001).first()
    assert approx.total_interactions == exact.total_interactions
    assert abs(approx.approx_unique_users - exact.unique_users) <= 0.05 * exact.unique_users
    assert abs(approx.approx_unique_items - exact.unique_items) <= 0.05 * exact.unique_items


def test_stream_read_delivers_every_message_once(spark, sf001):
    got = jobs.message_stream_read(spark, sf001)
    table = spark.read.parquet(os.path.join(sf001, "event_messages.parquet"))
    assert got.count() == table.count()
    assert got.exceptAll(table.select(*got.columns)).count() == 0


def test_watermarked_windows_equal_closed_batch_windows(spark, sf001):
    got = jobs.window_feature_stream(spark, sf001)
    acc = evops.accepted_events(jobs._messages(spark, sf001))
    limit = acc.agg(F.max("event_time")).first()[0]
    want = wn.sliding_event_counts(acc).where(F.col("window.end") <= F.lit(limit) - F.expr("INTERVAL 30 SECONDS"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_consumer_job_saves_resumed_state(spark, sf001):
    counts = jobs.trailing_feature_consumer(spark, sf001)
    want = jobs.resumed_trailing_counts(spark, sf001)
    assert counts.exceptAll(want).count() == 0 and want.exceptAll(counts).count() == 0


def test_training_report(spark, sf0001):
    r = jobs.train_and_evaluate(spark, sf0001).first()
    assert r.rank == 32 and r.max_iter == 20
    for name in ("precision_at_5", "recall_at_5", "map_at_5", "ndcg_at_5"):
        assert 0.0 <= r[name] <= 1.0
    assert r.train_pairs + r.validation_pairs + r.test_pairs == jobs.pair_ratings(spark, sf0001).count()
