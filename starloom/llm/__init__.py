"""Operators for preparing language-model training data: tokenisation, scoring, filtering,
near-duplicate grouping, packing and vector search over document tables.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies
them to the tables of a folder. Nothing outside this subpackage imports it.
"""
