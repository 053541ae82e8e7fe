"""Defaults shared by the operators.

Every value here is also a keyword argument of the operator that uses it.
"""

from __future__ import annotations

# Preference weight of each event type; any other type, null included, weighs 0.
EVENT_WEIGHTS = {
    "view": 1.0,
    "click": 2.0,
    "search": 2.0,
    "add_to_cart": 3.0,
    "purchase": 5.0,
}

# Event types that show positive intent.
POSITIVE_TYPES = ("click", "add_to_cart", "purchase")

# Count column for each counted event type, in output order.
COUNT_COLUMNS = {
    "view": "views_5m",
    "click": "clicks_5m",
    "search": "searches_5m",
    "add_to_cart": "add_to_carts_5m",
    "purchase": "purchases_5m",
}

RATING_CAP = 5.0

# Steps of a visit towards a purchase, in order.
FUNNEL_STEPS = ("view", "click", "add_to_cart", "purchase")

# Sliding windows: size and slide; the global watermark's lateness.
WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
LATENESS = "30 seconds"

# Trailing per-user window and per-user lateness, in microseconds.
TRAILING_WINDOW_US = 5 * 60 * 1_000_000
TRAILING_LATENESS_US = 30 * 1_000_000

# Hold-out rule: minimum pairs per user and item to be eligible; minimum pairs
# per user for a validation pair.
MIN_USER_PAIRS = 2
MIN_ITEM_PAIRS = 2
MIN_VALIDATION_USER_PAIRS = 3

# Matrix factorisation.
ALS_RANK = 32
ALS_REG_PARAM = 0.2
ALS_MAX_ITER = 20
ALS_SEED = 42
# Confidence that one point of rating adds in the implicit fit.
ALS_ALPHA = 1.0
# User and item blocks.  The starting factors depend on them, so the number is
# fixed; raise it for more parallelism.
ALS_BLOCKS = 10

# Ranking depth and candidate depth.
TOP_K = 5
CANDIDATE_DEPTH = 500

# Default NDCG discount offset: gain at rank r is 1 / log2(r + offset).
NDCG_OFFSET = 2

TRIGGER_INTERVAL = "30 seconds"

DEFAULT_TOPIC = "user-events"
DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"
