"""Operators for preparing text corpora: tokenizing, packing, deduplication, language and licence checks, archives.

Each module holds one operator.  An operator takes DataFrames and returns a
DataFrame; ``queries`` applies them to a folder of input tables.
"""
