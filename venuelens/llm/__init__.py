"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column; some operators also read `source`.
Nothing else in the library depends on this package.
"""
