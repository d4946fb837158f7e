"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and, next to it, a
job ``(spark, root) -> DataFrame`` that applies it to the ``documents`` table
and condenses the outcome to one row per document.
"""
