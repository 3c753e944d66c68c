"""Preparing text, page, chat and embedding tables for training language models.

Each module holds one operator that works on DataFrames, and a job
``fn(spark, data_dir)`` that applies it to a whole table.
"""
