"""Turn customer-product review logs into training data for cross-domain recommenders.

The package is a set of DataFrame-in, DataFrame-out operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), batch jobs that chain the
operators through Parquet (``plans``) and Structured Streaming jobs (``streaming``).
``catalog`` exposes every query as a function of ``(spark, data_dir)`` over a directory
of tables. Nothing in the package creates or stops a Spark session.
"""

__version__ = "0.1.0"
