"""Batch text and key/value jobs on Spark.

Token counting, first-token counts on skewed keys with optional salting,
merging stored partial counts, integer-pair sorting, top-N, packing small
files into key/value archives, block accounting over file listings, and
streaming versions of the counting jobs.  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
