"""Operators that prepare text and embeddings as training data for language models.

Documents are rows with a ``text`` column and, for operators that compare rows, an integer
``doc_id``. Operators that annotate documents preserve all input rows and columns. An output column
replaces an input column of the same name, and no other column names are reserved.
"""
