"""Named jobs over a folder of stored tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet
table per name (``event_messages``, ``interactions``, ``consumer_state``,
``model_scores``, ``rating_splits``).  Each job reads the whole of the tables it
needs and returns a DataFrame; jobs that write (sinks, streams, the training
job) put their files in fresh folders under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.operators import events as evops
from clickwise.operators import metrics as mt
from clickwise.operators import ratings as rt
from clickwise.operators import recommend as rc
from clickwise.operators import similar_items as si
from clickwise.operators import split as sp
from clickwise.operators import trailing as tr
from clickwise.operators import windows as wn
from clickwise.plans import consumer, increments, serving, training
from clickwise.session import work_dir
from clickwise.sources import interactions as src
from clickwise.sources import messages as msg
from clickwise.streaming import capture
from clickwise.streaming import trailing as strail


#: When the stored model scores were served as recommendations.
SERVED_AT = "2024-03-04T00:00:00Z"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.read_messages(spark, table_path(data_dir, "event_messages"))


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_interactions(spark, table_path(data_dir, "interactions"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _accepted(spark, data_dir):
    return evops.accepted_events(_messages(spark, data_dir))


def _pairs(spark, data_dir):
    return rt.pair_ratings(_interactions(spark, data_dir))


def _split(spark, data_dir):
    return sp.split_assignment(_pairs(spark, data_dir))


def _one_row(spark: SparkSession, df: DataFrame):
    """Collect a one-row summary and hand it back as a DataFrame, so a check
    on it and the returned result come from one computation."""
    rows = df.collect()
    return rows[0] if rows else None, spark.createDataFrame(rows, df.schema)


# --- messages -------------------------------------------------------------


def json_event_decode(spark, data_dir):
    return evops.decode_events(_messages(spark, data_dir))


def event_time_parse(spark, data_dir):
    return evops.event_times(_messages(spark, data_dir))


def invalid_message_quarantine(spark, data_dir):
    return evops.rejected_messages(_messages(spark, data_dir))


def interaction_projection(spark, data_dir):
    return evops.interaction_rows(_messages(spark, data_dir))


def reject_reason_counts(spark, data_dir):
    return evops.reject_reason_counts(_messages(spark, data_dir))


# --- windows and per-user state ------------------------------------------


def sliding_event_counts(spark, data_dir):
    return wn.sliding_event_counts(_accepted(spark, data_dir))


def per_user_watermark(spark, data_dir):
    return tr.per_user_watermark(_accepted(spark, data_dir))


def per_user_late_events(spark, data_dir):
    return tr.per_user_late_events(_accepted(spark, data_dir))


def trailing_event_counts(spark, data_dir):
    return tr.trailing_event_counts(_accepted(spark, data_dir))


def user_state_snapshot(spark, data_dir):
    return tr.user_state_snapshot(_accepted(spark, data_dir))


def late_event_summary(spark, data_dir):
    return tr.late_event_summary(_accepted(spark, data_dir))


def resumed_trailing_counts(spark, data_dir):
    return tr.trailing_event_counts(_accepted(spark, data_dir), saved=_table(spark, data_dir, "consumer_state"))


def resumed_state_snapshot(spark, data_dir):
    return tr.user_state_snapshot(_accepted(spark, data_dir), saved=_table(spark, data_dir, "consumer_state"))


# --- interactions and ratings --------------------------------------------


def interaction_parquet_scan(spark, data_dir):
    return _interactions(spark, data_dir)


def interaction_clean(spark, data_dir):
    return rt.clean_interactions(_interactions(spark, data_dir))


def interaction_row_id(spark, data_dir):
    return rt.with_row_id(rt.clean_interactions(_interactions(spark, data_dir)))


def event_weight(spark, data_dir):
    return rt.with_event_weight(_interactions(spark, data_dir))


def positive_flag(spark, data_dir):
    return rt.with_positive_flag(_interactions(spark, data_dir))


def weighted_event_filter(spark, data_dir):
    return rt.weighted_events(_interactions(spark, data_dir))


def pair_ratings(spark, data_dir):
    return _pairs(spark, data_dir)


def deduplicated_ratings(spark, data_dir):
    """Ratings from the topic without redelivered events; the interaction rows
    behind them are stored first."""
    folder = work_dir(spark, "deduplicated-interactions")
    src.write_interactions(evops.first_deliveries(_messages(spark, data_dir)), folder)
    return rt.counted_pair_ratings(src.scan_interactions(spark, folder))


def similar_items(spark, data_dir):
    return si.similar_items(_pairs(spark, data_dir).where("is_positive = 1"))


def user_pair_counts(spark, data_dir):
    return rt.user_pair_counts(_pairs(spark, data_dir))


def item_pair_counts(spark, data_dir):
    return rt.item_pair_counts(_pairs(spark, data_dir))


def dataset_stats(spark, data_dir):
    return rt.dataset_stats(_interactions(spark, data_dir))


def dataset_stats_approx(spark, data_dir):
    return rt.dataset_stats_approx(_interactions(spark, data_dir))


# --- split ----------------------------------------------------------------


def holdout_eligibility(spark, data_dir):
    return sp.holdout_eligibility(_pairs(spark, data_dir))


def latest_positive_pairs(spark, data_dir):
    return sp.latest_positive_pairs(sp.holdout_eligibility(_pairs(spark, data_dir)))


def one_holdout_per_item(spark, data_dir):
    return sp.one_holdout_per_item(sp.latest_positive_pairs(sp.holdout_eligibility(_pairs(spark, data_dir))))


def holdout_labels(spark, data_dir):
    return sp.holdouts(_pairs(spark, data_dir))


def split_assignment(spark, data_dir):
    return _split(spark, data_dir)


def split_stats(spark, data_dir):
    row, df = _one_row(spark, sp.split_stats(_split(spark, data_dir)))
    sp.require_positive_test(row)
    return df


def relevant_items(spark, data_dir):
    return sp.relevant_items(_split(spark, data_dir))


def vocabulary_check(spark, data_dir):
    row, df = _one_row(spark, sp.missing_from_train(_split(spark, data_dir)))
    sp.require_vocabulary(row)
    return df


def merge_ratings(spark, data_dir):
    sets = sp.rating_sets(_split(spark, data_dir))
    return rt.merge_ratings(sets["train"], sets["validation"])


def supplied_split_vocabulary_check(spark, data_dir):
    return sp.supplied_split_check(_table(spark, data_dir, "rating_splits"))


def supplied_split_merge(spark, data_dir):
    return sp.supplied_split_merge(_table(spark, data_dir, "rating_splits"))


# --- recommendation over given scores --------------------------------------


def _scores(spark, data_dir):
    return _table(spark, data_dir, "model_scores").select("user_id", "item_id", "score")


def _test_users(split_pairs):
    return split_pairs.where(F.col("split") == "test").select("user_id")


def _known(split_pairs):
    return split_pairs.where(F.col("split").isin("train", "validation")).select("user_id", "item_id")


def restrict_to_test_users(spark, data_dir):
    return rc.restrict_to_users(_scores(spark, data_dir), _test_users(_split(spark, data_dir)))


def exclude_seen_items(spark, data_dir):
    return rc.exclude_seen_items(_scores(spark, data_dir), _known(_split(spark, data_dir)))


def top_k_recommendations(spark, data_dir):
    return rc.top_k(_scores(spark, data_dir))


def recommendation_lists(spark, data_dir):
    return rc.recommendation_lists(rc.top_k(_scores(spark, data_dir)))


def _unseen_ranked_for_test_users(spark, data_dir):
    s = _split(spark, data_dir)
    return rc.unseen_top_k(_scores(spark, data_dir), _test_users(s), _known(s)), s


def unseen_top_k_for_test_users(spark, data_dir):
    ranked, _ = _unseen_ranked_for_test_users(spark, data_dir)
    return rc.recommendation_lists(ranked)


def unseen_top_k_all_users(spark, data_dir):
    return rc.unseen_top_k(_scores(spark, data_dir), None, _pairs(spark, data_dir))


def recommendation_outcomes(spark, data_dir, since: str = SERVED_AT):
    """What became of the items recommended to all users at the time ``since``."""
    return rc.recommendation_outcomes(unseen_top_k_all_users(spark, data_dir), _accepted(spark, data_dir), since)


def recommendation_hits(spark, data_dir):
    ranked, s = _unseen_ranked_for_test_users(spark, data_dir)
    return mt.recommendation_hits(ranked, sp.relevant_pairs(s))


def _metrics(spark, data_dir, offsets=(settings.NDCG_OFFSET,)):
    ranked, s = _unseen_ranked_for_test_users(spark, data_dir)
    return mt.ranking_metrics(ranked, sp.relevant_pairs(s), ndcg_offsets=offsets)


def precision_at_k(spark, data_dir):
    return _metrics(spark, data_dir).select(F.col("precision").alias("precision_at_k"), "evaluated_users")


def recall_at_k(spark, data_dir):
    return _metrics(spark, data_dir).select(F.col("recall").alias("recall_at_k"), "evaluated_users")


def map_at_k(spark, data_dir):
    return _metrics(spark, data_dir).select(F.col("map").alias("map_at_k"), "evaluated_users")


def ndcg_at_k(spark, data_dir):
    return _metrics(spark, data_dir).select(F.col("ndcg").alias("ndcg_at_k"), "evaluated_users")


def ranking_metrics_report(spark, data_dir):
    m = _metrics(spark, data_dir, offsets=(settings.NDCG_OFFSET, 1))
    return m.select(
        F.col("precision").alias("precision_at_5"),
        F.col("recall").alias("recall_at_5"),
        F.col("map").alias("map_at_5"),
        F.col("ndcg").alias("ndcg_at_5"),
        F.col("ndcg_1").alias("ndcg_at_5_standard"),
        "evaluated_users",
    )


def rating_rmse(spark, data_dir):
    rs = _table(spark, data_dir, "rating_splits")
    test = rs.where((F.col("split") == "test") & F.col("rating").isNotNull())
    return mt.rmse(mt.score_pairs(test, _scores(spark, data_dir)), count_name="scored_rows")


def holdout_score_rmse(spark, data_dir):
    test = _split(spark, data_dir).where(F.col("split") == "test")
    return mt.rmse(mt.score_pairs(test, _scores(spark, data_dir)), count_name="scored_pairs")


# --- model training and evaluation ---------------------------------------


def als_fit(spark, data_dir):
    return training.als_factor_job(_interactions(spark, data_dir))


def als_predict(spark, data_dir):
    return training.als_validation_predictions(_interactions(spark, data_dir))


def als_candidates(spark, data_dir):
    return training.als_refit_candidates(_interactions(spark, data_dir))


def train_and_evaluate(spark, data_dir):
    return training.train_and_evaluate(_interactions(spark, data_dir))


def messages_to_evaluation(spark, data_dir):
    """Decode the topic into interaction rows, store them, and train on the
    stored folder exactly as on captured interactions."""
    folder = work_dir(spark, "interactions")
    src.write_interactions(evops.interaction_rows(_messages(spark, data_dir)), folder)
    return training.train_and_evaluate(src.scan_interactions(spark, folder))


def mean_rating_baseline_metrics(spark, data_dir):
    return training.mean_rating_baseline(_split(spark, data_dir))


def implicit_als_report(spark, data_dir):
    return training.implicit_report(_interactions(spark, data_dir))


def als_parameter_search(spark, data_dir):
    return training.parameter_search(_interactions(spark, data_dir))


def recommendation_refresh(spark, data_dir):
    return serving.refresh_recommendations(_interactions(spark, data_dir), work_dir(spark, "recommendations"))


def recommendation_update(spark, data_dir):
    """New recommendations after the topic's events, from a model of the interactions."""
    model = serving.fit_stored_model(_pairs(spark, data_dir), work_dir(spark, "model"))
    return serving.update_recommendations(
        model, incremental_ratings(spark, data_dir), _accepted(spark, data_dir), work_dir(spark, "updated-recommendations")
    )


def rolling_backtest(spark, data_dir):
    return serving.rolling_backtest(_interactions(spark, data_dir))


def session_activity_counts(spark, data_dir):
    return wn.session_activity(_accepted(spark, data_dir))


def session_funnel(spark, data_dir):
    return wn.session_funnel(_accepted(spark, data_dir))


def feature_freshness(spark, data_dir):
    return wn.feature_freshness(_accepted(spark, data_dir), _table(spark, data_dir, "window_features"))


def point_in_time_features(spark, data_dir):
    return wn.point_in_time_features(_accepted(spark, data_dir), _table(spark, data_dir, "window_features"))


# --- streams and sinks -------------------------------------------------------


def _stream_path(data_dir: str, name: str) -> str:
    """A table's path as a pattern that matches only itself.  A file source takes
    a pattern for a single file as well as for a folder of part files."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def _message_stream(spark, data_dir, max_files_per_trigger: int | None = None):
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return msg.read_message_stream(spark, "parquet", path=_stream_path(data_dir, "event_messages"), options=opts)


def _saved_state_stream(spark, data_dir):
    schema = spark.read.parquet(table_path(data_dir, "consumer_state")).schema
    return spark.readStream.schema(schema).parquet(_stream_path(data_dir, "consumer_state"))


def _drain(spark, stream, name, **kw):
    out, ckpt = work_dir(spark, name), work_dir(spark, f"{name}-checkpoint")
    capture.start_sink(stream, out, ckpt, available_now=True, **kw).awaitTermination()
    return spark.read.parquet(out)


def message_stream_read(spark, data_dir):
    return _drain(spark, _message_stream(spark, data_dir), "messages")


def interaction_capture_stream(spark, data_dir):
    return _drain(spark, capture.interaction_capture(_message_stream(spark, data_dir)), "interactions")


def window_feature_stream(spark, data_dir):
    return _drain(spark, capture.window_features(_message_stream(spark, data_dir)), "features")


def watermarked_event_counts(spark, data_dir):
    return window_feature_stream(spark, data_dir)


def dual_stream_job(spark, data_dir):
    """Both streams from one topic; returns the rows each one wrote."""
    messages = _message_stream(spark, data_dir)
    i_out, f_out = work_dir(spark, "interactions"), work_dir(spark, "features")
    capture.run_dual_stream(
        messages, i_out, work_dir(spark, "interactions-checkpoint"), f_out, work_dir(spark, "features-checkpoint"),
        available_now=True,
    )
    i_rows = spark.read.parquet(i_out).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("interactions").alias("query"), "rows")
    f_rows = spark.read.parquet(f_out).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("window_features").alias("query"), "rows")
    return i_rows.unionByName(f_rows)


def keyed_event_publish(spark, data_dir):
    """Publish accepted events keyed by user into a folder; returns what was written."""
    folder = work_dir(spark, "published")
    msg.publish_messages(msg.keyed_messages(_accepted(spark, data_dir)), fmt="parquet", path=folder)
    return spark.read.parquet(folder)


def trailing_counts_stream(spark, data_dir):
    accepted = evops.accepted_events(_message_stream(spark, data_dir))
    return _drain(spark, strail.trailing_counts_stream(accepted), "trailing")


def trailing_feature_consumer(spark, data_dir):
    """The consumer job resumed from the stored consumer state; returns the
    trailing-count rows it emitted (rejects, late events and the new saved
    state are written beside them)."""
    paths = consumer.ConsumerPaths(
        counts=work_dir(spark, "consumer-counts"),
        late=work_dir(spark, "consumer-late"),
        rejects=work_dir(spark, "consumer-rejects"),
        state=work_dir(spark, "consumer-state"),
        counts_checkpoint=work_dir(spark, "consumer-counts-checkpoint"),
        rejects_checkpoint=work_dir(spark, "consumer-rejects-checkpoint"),
    )
    consumer.run_trailing_consumer(_message_stream(spark, data_dir), _saved_state_stream(spark, data_dir), paths)
    return spark.read.parquet(paths.counts).drop("batch_id")


def interruptible_consumer_state(spark, data_dir):
    """Per-user state after all messages, starting from the stored one and saved
    every 50,000 events on the way."""
    return consumer.run_resumable_consumer(
        _message_stream(spark, data_dir), _table(spark, data_dir, "consumer_state"),
        work_dir(spark, "consumer-versions"), work_dir(spark, "consumer-versions-checkpoint"), save_every=50_000,
    )


def incremental_ratings(spark, data_dir):
    """Stored ratings of the interactions, brought up to date from the topic."""
    return increments.update_ratings(_interactions(spark, data_dir), _message_stream(spark, data_dir), work_dir(spark, "stored-ratings"))


def window_feature_corrections(spark, data_dir):
    return increments.corrected_window_features(_message_stream(spark, data_dir), work_dir(spark, "stored-windows"))


def feature_backfill(spark, data_dir):
    paths = consumer.BackfillPaths(
        decoded=work_dir(spark, "backfill-decoded"),
        interactions=work_dir(spark, "backfill-interactions"),
        rejects=work_dir(spark, "backfill-rejects"),
        features=work_dir(spark, "backfill-features"),
    )
    return consumer.feature_backfill(_messages(spark, data_dir), paths)
