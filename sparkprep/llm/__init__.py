"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator on DataFrames of any schema that has the named
columns; ``queries`` applies them to a folder of Parquet tables.
"""
