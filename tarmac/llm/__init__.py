"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator over DataFrames of documents, pages or chat
turns; `jobs` applies them to a folder of Parquet tables.
"""
