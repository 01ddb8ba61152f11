"""Preparing text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies them to stored tables. Nothing outside this package
imports it.
"""
