"""clickwise: user-activity events to features, ratings and recommendations on Spark.

The library is a set of functions from DataFrames to DataFrames. Callers own the
SparkSession; every operator is lazy and leaves physical planning to Catalyst.

Subpackages
-----------
sources     reading and writing topic messages, interaction tables and state
functions   column expressions: payload decoding, time parsing, weights, counts
operators   batch operators: decoding, windows, per-user trailing state,
            ratings, the time-based split, recommendation and evaluation
streaming   Structured Streaming jobs built from the same operators
plans       end-to-end jobs (feature backfill, consumer, training and evaluation)
jobs        one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
