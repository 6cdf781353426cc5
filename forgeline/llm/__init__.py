"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator: a function from DataFrames to DataFrames.
:mod:`forgeline.llm.queries` applies them to the corpus tables.
"""
