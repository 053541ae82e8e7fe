"""Reference SQL (DuckDB dialect) for the rating, split, ranking and metric
operators, over views named after the stored tables (``interactions``,
``model_scores``, ``rating_splits``).  Shared steps are CTE text."""

from clickwise.operators.events_sql import DECODED_CTE

CLEAN_CTE = r"""
clean AS (
    SELECT user_id, item_id, event_type, event_time FROM interactions
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
)
"""

_WEIGHT = r"""CASE event_type WHEN 'view' THEN 1.0 WHEN 'click' THEN 2.0 WHEN 'search' THEN 2.0
              WHEN 'add_to_cart' THEN 3.0 WHEN 'purchase' THEN 5.0 ELSE 0.0 END::DOUBLE"""

_POSITIVE = "CASE WHEN event_type IN ('click', 'add_to_cart', 'purchase') THEN 1 ELSE 0 END::INTEGER"

PAIRS_CTE = CLEAN_CTE + rf"""
, weighted AS (
    SELECT *, {_WEIGHT} AS event_weight, {_POSITIVE} AS is_positive FROM clean
),
pairs AS (
    SELECT user_id, item_id, least(5.0, sum(event_weight))::DOUBLE AS rating,
           max(event_time) AS last_event_time, max(is_positive)::INTEGER AS is_positive
    FROM weighted WHERE event_weight > 0 GROUP BY user_id, item_id
)
"""

SPLIT_CTE = PAIRS_CTE + r"""
, ucount AS (SELECT user_id, count(*) AS user_pair_count FROM pairs GROUP BY user_id),
icount AS (SELECT item_id, count(*) AS item_pair_count FROM pairs GROUP BY item_id),
eligible AS (
    SELECT p.*, u.user_pair_count, i.item_pair_count
    FROM pairs p JOIN ucount u USING (user_id) JOIN icount i USING (item_id)
    WHERE p.is_positive = 1 AND u.user_pair_count >= 2 AND i.item_pair_count >= 2
),
latest AS (
    SELECT user_id, item_id, last_event_time, user_pair_count, positive_rank FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_event_time DESC, item_id DESC)::INTEGER
               AS positive_rank
        FROM eligible) WHERE positive_rank <= 2
),
winners AS (
    SELECT user_id, item_id, last_event_time, user_pair_count, positive_rank FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY last_event_time DESC, user_id DESC) AS rn
        FROM latest) WHERE rn = 1
),
labels AS (
    SELECT user_id, item_id,
           CASE WHEN positive_rank = 1 THEN 'test'
                WHEN positive_rank = 2 AND user_pair_count >= 3 THEN 'validation' END AS split
    FROM winners
),
split_pairs AS (
    SELECT p.*, coalesce(l.split, 'train') AS split
    FROM pairs p LEFT JOIN (SELECT * FROM labels WHERE split IS NOT NULL) l USING (user_id, item_id)
)
"""

INTERACTION_PARQUET_SCAN = "SELECT user_id, item_id, event_type, event_time FROM interactions"

INTERACTION_CLEAN = "WITH " + CLEAN_CTE + "SELECT * FROM clean"

EVENT_WEIGHT = rf"""SELECT user_id, item_id, event_type, event_time, {_WEIGHT} AS event_weight FROM interactions"""

POSITIVE_FLAG = rf"""SELECT user_id, item_id, event_type, event_time, {_POSITIVE} AS is_positive FROM interactions"""

WEIGHTED_EVENT_FILTER = "WITH " + CLEAN_CTE + rf"""
SELECT * FROM (SELECT *, {_WEIGHT} AS event_weight FROM clean) WHERE event_weight > 0
"""

PAIR_RATINGS = "WITH " + PAIRS_CTE + "SELECT * FROM pairs"

USER_PAIR_COUNTS = "WITH " + PAIRS_CTE + "SELECT user_id, count(*) AS user_pair_count FROM pairs GROUP BY user_id"

ITEM_PAIR_COUNTS = "WITH " + PAIRS_CTE + "SELECT item_id, count(*) AS item_pair_count FROM pairs GROUP BY item_id"

DATASET_STATS = "WITH " + CLEAN_CTE + r"""
SELECT count(*) AS total_interactions, count(DISTINCT user_id) AS unique_users, count(DISTINCT item_id) AS unique_items
FROM clean
"""

HOLDOUT_ELIGIBILITY = "WITH " + SPLIT_CTE + "SELECT * FROM eligible"

LATEST_POSITIVE_PAIRS = "WITH " + SPLIT_CTE + "SELECT * FROM latest"

ONE_HOLDOUT_PER_ITEM = "WITH " + SPLIT_CTE + "SELECT * FROM winners"

HOLDOUT_LABELS = "WITH " + SPLIT_CTE + "SELECT * FROM labels WHERE split IS NOT NULL"

SPLIT_ASSIGNMENT = "WITH " + SPLIT_CTE + "SELECT * FROM split_pairs"

SPLIT_STATS = "WITH " + SPLIT_CTE + r"""
SELECT count(*) FILTER (WHERE split = 'train') AS train_pairs,
       count(*) FILTER (WHERE split = 'validation') AS validation_pairs,
       count(*) FILTER (WHERE split = 'test') AS test_pairs,
       count(DISTINCT user_id) FILTER (WHERE split = 'test' AND is_positive = 1) AS test_users
FROM split_pairs
"""

RELEVANT_ITEMS = "WITH " + SPLIT_CTE + r"""
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items
FROM split_pairs WHERE split = 'test' AND is_positive = 1 GROUP BY user_id
"""

VOCABULARY_CHECK = "WITH " + SPLIT_CTE + r"""
SELECT (SELECT count(*) FROM (SELECT user_id FROM split_pairs WHERE split = 'test'
                              EXCEPT SELECT user_id FROM split_pairs WHERE split = 'train')) AS missing_test_users,
       (SELECT count(*) FROM (SELECT item_id FROM split_pairs WHERE split = 'test'
                              EXCEPT SELECT item_id FROM split_pairs WHERE split = 'train')) AS missing_test_items
"""

MERGE_RATINGS = "WITH " + SPLIT_CTE + r"""
SELECT user_id, item_id, least(5.0, sum(rating))::DOUBLE AS rating
FROM split_pairs WHERE split IN ('train', 'validation') GROUP BY user_id, item_id
"""

SUPPLIED_SPLIT_VOCABULARY_CHECK = r"""
WITH m AS (
    SELECT (SELECT count(*) FROM (SELECT user_id FROM rating_splits WHERE split = 'test'
                                  EXCEPT SELECT user_id FROM rating_splits WHERE split = 'train')) AS missing_test_users,
           (SELECT count(*) FROM (SELECT item_id FROM rating_splits WHERE split = 'test'
                                  EXCEPT SELECT item_id FROM rating_splits WHERE split = 'train')) AS missing_test_items
)
SELECT *, missing_test_users = 0 AND missing_test_items = 0 AS valid FROM m
"""

SUPPLIED_SPLIT_MERGE = r"""
SELECT user_id, item_id, least(5.0, sum(rating))::DOUBLE AS rating
FROM rating_splits WHERE split IN ('train', 'validation') AND rating IS NOT NULL
GROUP BY user_id, item_id
"""

# --- ranking over given scores ----------------------------------------------

RANKED_CTE = SPLIT_CTE + r"""
, test_users AS (SELECT DISTINCT user_id FROM split_pairs WHERE split = 'test'),
known AS (SELECT user_id, item_id FROM split_pairs WHERE split IN ('train', 'validation')),
remaining AS (
    SELECT s.user_id, s.item_id, s.score FROM model_scores s
    WHERE s.user_id IN (SELECT user_id FROM test_users)
      AND NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = s.user_id AND k.item_id = s.item_id)
),
ranked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC)::INTEGER AS rank
        FROM remaining) WHERE rank <= 5
),
relevant AS (SELECT DISTINCT user_id, item_id FROM split_pairs WHERE split = 'test' AND is_positive = 1),
nrel AS (SELECT user_id, count(*) AS n FROM relevant GROUP BY user_id),
hits AS (
    SELECT r.user_id, r.item_id, r.rank, CASE WHEN v.item_id IS NULL THEN 0 ELSE 1 END::INTEGER AS hit
    FROM ranked r JOIN nrel USING (user_id)
    LEFT JOIN relevant v ON v.user_id = r.user_id AND v.item_id = r.item_id
),
cum AS (
    SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS h FROM hits
),
per_user AS (
    SELECT c.user_id, sum(c.hit) / 5.0 AS p, sum(c.hit) / any_value(n.n) AS r,
           sum(CASE WHEN c.hit = 1 THEN c.h / c.rank ELSE 0 END) / least(any_value(n.n), 5) AS ap,
           sum(c.hit / log2(c.rank + 2)) AS dcg2, sum(c.hit / log2(c.rank + 1)) AS dcg1,
           least(any_value(n.n), 5) AS m
    FROM cum c JOIN nrel n USING (user_id) GROUP BY c.user_id
),
scored AS (
    SELECT *, dcg2 / (SELECT sum(1 / log2(g + 2)) FROM range(1, m + 1) AS t(g)) AS ndcg2,
              dcg1 / (SELECT sum(1 / log2(g + 1)) FROM range(1, m + 1) AS t(g)) AS ndcg1
    FROM per_user
)
"""

RESTRICT_TO_TEST_USERS = "WITH " + SPLIT_CTE + r"""
SELECT * FROM model_scores WHERE user_id IN (SELECT user_id FROM split_pairs WHERE split = 'test')
"""

EXCLUDE_SEEN_ITEMS = "WITH " + SPLIT_CTE + r"""
SELECT s.* FROM model_scores s
WHERE NOT EXISTS (SELECT 1 FROM split_pairs k WHERE k.split IN ('train', 'validation')
                  AND k.user_id = s.user_id AND k.item_id = s.item_id)
"""

TOP_K_RECOMMENDATIONS = r"""
SELECT * FROM (
    SELECT user_id, item_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC)::INTEGER AS rank
    FROM model_scores) WHERE rank <= 5
"""

RECOMMENDATION_LISTS = r"""
SELECT user_id, list({'item_id': item_id, 'score': score, 'rank': rank} ORDER BY rank) AS recommendations
FROM (""" + TOP_K_RECOMMENDATIONS + r""") GROUP BY user_id
"""

UNSEEN_TOP_K_FOR_TEST_USERS = "WITH " + RANKED_CTE + r"""
SELECT user_id, list({'item_id': item_id, 'score': score, 'rank': rank} ORDER BY rank) AS recommendations
FROM ranked GROUP BY user_id
"""

UNSEEN_TOP_K_ALL_USERS = "WITH " + PAIRS_CTE + r"""
SELECT * FROM (
    SELECT s.user_id, s.item_id, s.score,
           row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.item_id ASC)::INTEGER AS rank
    FROM model_scores s
    WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = s.user_id AND p.item_id = s.item_id)
) WHERE rank <= 5
"""

RECOMMENDATION_HITS = "WITH " + RANKED_CTE + "SELECT user_id, item_id, rank, hit FROM hits"

PRECISION_AT_K = "WITH " + RANKED_CTE + r"""
SELECT coalesce(avg(p), 0.0)::DOUBLE AS precision_at_k, count(*) AS evaluated_users FROM scored
"""

RECALL_AT_K = "WITH " + RANKED_CTE + r"""
SELECT coalesce(avg(r), 0.0)::DOUBLE AS recall_at_k, count(*) AS evaluated_users FROM scored
"""

MAP_AT_K = "WITH " + RANKED_CTE + r"""
SELECT coalesce(avg(ap), 0.0)::DOUBLE AS map_at_k, count(*) AS evaluated_users FROM scored
"""

NDCG_AT_K = "WITH " + RANKED_CTE + r"""
SELECT coalesce(avg(ndcg2), 0.0)::DOUBLE AS ndcg_at_k, count(*) AS evaluated_users FROM scored
"""

RANKING_METRICS_REPORT = "WITH " + RANKED_CTE + r"""
SELECT coalesce(avg(p), 0.0)::DOUBLE AS precision_at_5, coalesce(avg(r), 0.0)::DOUBLE AS recall_at_5,
       coalesce(avg(ap), 0.0)::DOUBLE AS map_at_5, coalesce(avg(ndcg2), 0.0)::DOUBLE AS ndcg_at_5,
       coalesce(avg(ndcg1), 0.0)::DOUBLE AS ndcg_at_5_standard, count(*) AS evaluated_users
FROM scored
"""

RATING_RMSE = r"""
SELECT coalesce(sqrt(avg(power(s.score::DOUBLE - t.rating, 2))), 'infinity'::DOUBLE) AS rmse, count(*) AS scored_rows
FROM rating_splits t JOIN model_scores s USING (user_id, item_id)
WHERE t.split = 'test' AND t.rating IS NOT NULL
"""

HOLDOUT_SCORE_RMSE = "WITH " + SPLIT_CTE + r"""
SELECT coalesce(sqrt(avg(power(s.score::DOUBLE - t.rating, 2))), 'infinity'::DOUBLE) AS rmse, count(*) AS scored_pairs
FROM split_pairs t JOIN model_scores s USING (user_id, item_id)
WHERE t.split = 'test'
"""

# The baseline written the direct way: every test user against every item.
MEAN_RATING_BASELINE_METRICS = "WITH " + SPLIT_CTE + r"""
, known AS (SELECT user_id, item_id, rating FROM split_pairs WHERE split IN ('train', 'validation')),
means AS (SELECT item_id, avg(rating) AS score FROM known GROUP BY item_id),
test AS (SELECT * FROM split_pairs WHERE split = 'test'),
err AS (SELECT coalesce(sqrt(avg(power(m.score - t.rating, 2))), 'infinity'::DOUBLE) AS rmse
        FROM test t JOIN means m USING (item_id)),
users AS (SELECT DISTINCT user_id FROM test),
remaining AS (
    SELECT u.user_id, m.item_id, m.score FROM users u CROSS JOIN means m
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = u.user_id AND k.item_id = m.item_id)
),
ranked AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC) AS rank
                   FROM remaining) WHERE rank <= 5
),
relevant AS (SELECT DISTINCT user_id, item_id FROM split_pairs WHERE split = 'test' AND is_positive = 1),
nrel AS (SELECT user_id, count(*) AS n FROM relevant GROUP BY user_id),
hits AS (
    SELECT r.user_id, r.rank, CASE WHEN v.item_id IS NULL THEN 0 ELSE 1 END AS hit
    FROM ranked r JOIN nrel USING (user_id)
    LEFT JOIN relevant v ON v.user_id = r.user_id AND v.item_id = r.item_id
),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS h FROM hits),
per_user AS (
    SELECT c.user_id, sum(c.hit) / 5.0 AS p, sum(c.hit) / any_value(n.n) AS r,
           sum(CASE WHEN c.hit = 1 THEN c.h / c.rank ELSE 0 END) / least(any_value(n.n), 5) AS ap,
           sum(c.hit / log2(c.rank + 2)) AS dcg2, least(any_value(n.n), 5) AS m
    FROM cum c JOIN nrel n USING (user_id) GROUP BY c.user_id
),
scored AS (SELECT *, dcg2 / (SELECT sum(1 / log2(g + 2)) FROM range(1, m + 1) AS t(g)) AS ndcg2 FROM per_user)
SELECT (SELECT rmse FROM err) AS rmse,
       coalesce(avg(p), 0.0)::DOUBLE AS precision_at_5, coalesce(avg(r), 0.0)::DOUBLE AS recall_at_5,
       coalesce(avg(ap), 0.0)::DOUBLE AS map_at_5, coalesce(avg(ndcg2), 0.0)::DOUBLE AS ndcg_at_5,
       count(*) AS evaluated_users
FROM scored
"""

DEDUPLICATED_RATINGS = "WITH " + DECODED_CTE + rf""",
delivered AS (
    SELECT c.*, row_number() OVER (
        PARTITION BY c.event_id, CASE WHEN c.event_id IS NULL THEN (c."partition", c."offset") END
        ORDER BY m."timestamp", c."partition", c."offset") AS delivery
    FROM classified c JOIN event_messages m ON m."partition" = c."partition" AND m."offset" = c."offset"
    WHERE reason IS NULL
),
weighed AS (
    SELECT *, {_WEIGHT} AS weight, {_POSITIVE} AS positive
    FROM delivered WHERE delivery = 1 AND item_id IS NOT NULL
)
SELECT user_id, item_id, least(5.0, sum(weight))::DOUBLE AS rating, max(event_time) AS last_event_time,
       max(positive)::INTEGER AS is_positive, count(*) AS events
FROM weighed WHERE weight > 0 GROUP BY user_id, item_id
"""

SIMILAR_ITEMS = "WITH " + PAIRS_CTE + r""",
chosen AS (SELECT user_id, item_id FROM pairs WHERE is_positive = 1),
users AS (SELECT item_id, count(*) AS n FROM chosen GROUP BY item_id),
common AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users
    FROM chosen a JOIN chosen b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
rated AS (
    SELECT c.*, common_users / (u.n + v.n - common_users)::DOUBLE AS similarity
    FROM common c JOIN users u ON u.item_id = c.item_id JOIN users v ON v.item_id = c.similar_item_id
)
SELECT item_id, similar_item_id, rank::INTEGER AS rank, common_users, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS rank FROM rated) WHERE rank <= 5
"""

RECOMMENDATION_OUTCOMES = "WITH " + DECODED_CTE + ", " + PAIRS_CTE + r""",
served AS (""" + UNSEEN_TOP_K_ALL_USERS.split(PAIRS_CTE)[1] + r""")
SELECT s.user_id, s.item_id, s.rank, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type IN ('click', 'add_to_cart', 'purchase')) AS positive_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       min(event_time) FILTER (WHERE event_type IN ('click', 'add_to_cart', 'purchase')) AS first_positive_time
FROM served s LEFT JOIN accepted e ON e.user_id = s.user_id AND e.item_id = s.item_id AND e.event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
GROUP BY ALL
"""

INCREMENTAL_RATINGS = "WITH " + DECODED_CTE + rf""",
rated AS (
    SELECT user_id, item_id, event_type, event_time FROM accepted
    UNION ALL SELECT user_id, item_id, event_type, event_time::TIMESTAMPTZ FROM interactions
),
weighed AS (
    SELECT *, {_WEIGHT} AS weight, {_POSITIVE} AS positive FROM rated
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, item_id, least(5.0, sum(weight))::DOUBLE AS rating, max(event_time) AS last_event_time,
       max(positive)::INTEGER AS is_positive
FROM weighed WHERE weight > 0 GROUP BY user_id, item_id
"""
