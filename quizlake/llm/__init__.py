"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames; :mod:`quizlake.llm.jobs` applies
them to whole tables.
"""
