"""Operators that turn a document corpus into language-model training data.

Nothing else in the library imports this package. Its operators read only the columns they need
(``doc_id``, ``text`` and a few others), so extra input columns do not affect them.
"""
