"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with the columns ``doc_id`` and ``text``. Other columns are
ignored unless an operator documents that it returns them, so they cannot collide with its
internal column names.
"""

from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
