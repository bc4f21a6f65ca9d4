"""Preparing text corpora for language-model training: filtering, dedup, scans, packing, output.

Each module holds one operator with a general interface over DataFrames, and one job
``job(spark, folder)`` that applies it to the stored tables. Nothing else in the library
depends on this package.
"""
