"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and a
job of ``(spark, data_dir)`` that applies it to the whole ``documents`` table.
"""
