"""Ratings, the hold-out split and ranking metrics on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from clickwise.operators import ratings as rt
from clickwise.operators import split as sp

T0 = dt.datetime(2024, 1, 1)


def _interactions(spark, rows):
    data = [(u, i, ty, T0 + dt.timedelta(minutes=m)) for u, i, ty, m in rows]
    return spark.createDataFrame(data, "user_id int, item_id int, event_type string, event_time timestamp")


def test_pair_ratings_rules(spark):
    rows = [(1, 1, "view", m) for m in range(6)]
    rows += [(1, 2, "search", 0), (1, 3, "click", 0), (1, 3, "view", 5)]
    rows += [(1, 4, "purchase", 0), (1, 4, "click", 3), (1, 4, "error", 9), (1, 5, "error", 0)]
    rows += [(1, 6, "View", 0), (None, 6, "view", 0), (1, 1, None, 0)]
    got = {r.item_id: r for r in rt.pair_ratings(_interactions(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].rating, got[1].is_positive, got[1].last_event_time) == (5.0, 0, T0 + dt.timedelta(minutes=5))
    assert (got[2].rating, got[2].is_positive) == (2.0, 0)
    assert (got[3].rating, got[3].is_positive, got[3].last_event_time) == (3.0, 1, T0 + dt.timedelta(minutes=5))
    assert (got[4].rating, got[4].is_positive, got[4].last_event_time) == (5.0, 1, T0 + dt.timedelta(minutes=3))


# (user, item, minute of last event, positive, expected split)
SPLIT_CASE = [
    (1, 10, 9, 1, "test"), (1, 11, 8, 1, "validation"), (1, 12, 1, 0, "train"),
    (2, 10, 5, 1, "train"), (2, 13, 4, 1, "validation"), (2, 12, 1, 0, "train"),
    (3, 14, 9, 1, "test"), (3, 15, 8, 1, "train"),
    (4, 16, 9, 1, "train"), (4, 15, 3, 1, "train"), (4, 11, 1, 0, "train"), (4, 13, 1, 0, "train"), (4, 14, 1, 0, "train"),
    (5, 20, 7, 1, "train"), (5, 21, 7, 1, "train"),
    (6, 20, 1, 0, "train"), (6, 21, 7, 1, "test"),
]


def test_split_rule(spark):
    pairs = spark.createDataFrame(
        [(u, i, 3.0, T0 + dt.timedelta(minutes=m), p) for u, i, m, p, _ in SPLIT_CASE],
        "user_id int, item_id int, rating double, last_event_time timestamp, is_positive int",
    )
    got = {(r.user_id, r.item_id): r.split for r in sp.split_assignment(pairs).collect()}
    assert got == {(u, i): s for u, i, _, _, s in SPLIT_CASE}
    labelled = sp.split_assignment(pairs)
    assert sp.missing_from_train(labelled).first().asDict() == {"missing_test_users": 0, "missing_test_items": 0}


def test_no_positive_test_pair_fails(spark):
    rows = [(u, i, ty, i) for u in (1, 2) for i in (1, 2, 3) for ty in ("view", "search")]
    pairs = rt.pair_ratings(_interactions(spark, rows))
    with pytest.raises(sp.SplitError):
        sp.require_positive_test(sp.split_stats(sp.split_assignment(pairs)).first())


def _ranked(spark, lists):
    rows = [(u, item, float(10 - r), r) for u, items in lists.items() for r, item in enumerate(items, start=1)]
    return spark.createDataFrame(rows, "user_id int, item_id int, score double, rank int")


def _relevant(spark, rel):
    return spark.createDataFrame([(u, i) for u, items in rel.items() for i in items], "user_id int, item_id int")


def test_unknown_test_users_and_items_stop_the_job(spark):
    rows = [(1, 10, "train"), (1, 11, "test"), (2, 10, "test"), (3, 12, "test"), (4, 13, "validation")]
    row = sp.missing_from_train(spark.createDataFrame(rows, "user_id int, item_id int, split string")).first()
    with pytest.raises(sp.SplitError, match="2 users and 2 items"):
        sp.require_vocabulary(row)
