"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over DataFrames and the job function that applies it to a folder
of tables. Nothing outside this package imports it.
"""
