"""Column-level functions: JSON and CSV decoding, time parsing, rounding and the air index.

All are built from Spark's built-in expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""
