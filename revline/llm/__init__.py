"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and, below it, the job that applies
it to a folder of tables. Rows without a usable text or vector keep a defined
result instead of failing; every docstring states it.
"""
