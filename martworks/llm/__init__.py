"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames plus a job of
(spark, root) that applies it to the tables under ``root``.  Nothing outside
this subpackage imports it.
"""
