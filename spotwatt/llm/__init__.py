"""Preparing text corpora for language-model training.

Every operator takes a DataFrame and returns one; ``queries`` applies them to
the corpus tables.  Columns an operator does not need are ignored, so inputs may
carry extra columns of any name.
"""
