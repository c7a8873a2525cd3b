"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one query
function ``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
