"""Preparation of text, vectors and conversations for training language models.

Each module holds one operator: it takes and returns Spark DataFrames, and keeps
every row of its input. ``queries`` applies the operators to the stored tables.
"""
