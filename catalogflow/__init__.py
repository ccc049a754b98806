"""catalogflow: Spark jobs that turn game-catalogue API responses into analysis-ready tables.

The package ingests two kinds of raw responses — a paged stats listing fetched daily and a per-app
store lookup made weekly — lands them as Parquet, decodes and flattens their nested values, and
publishes dated tables. Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
