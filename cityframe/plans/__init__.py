"""End-to-end analyses.

Each module holds DataFrame-level transformations (taking and returning
DataFrames) and, for each published result, a function of
``(spark, base)`` that reads the Parquet tables under folder ``base``.
"""
