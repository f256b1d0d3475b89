"""Preparing text corpora for training language models.

Each module is one operator on DataFrames; :mod:`weblens.llm.jobs` applies
them to a folder of tables.
"""
