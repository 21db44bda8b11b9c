"""Predefined runs of every job and report against a directory of recorded tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. The directory is read-only:
plans that write tables, topics or models use a scratch directory and return what they wrote.
"""
