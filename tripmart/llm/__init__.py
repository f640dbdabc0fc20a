"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: it takes a DataFrame and returns a DataFrame, and says in its
docstring what nulls, empty texts and repeated rows give. `jobs` applies the operators to whole
tables of a data folder.
"""
