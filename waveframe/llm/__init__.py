"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

Operators read only the ``doc_id`` and ``text`` columns, so other input columns cannot collide with internal ones. Null
text is treated as empty, and empty input produces empty output. Nothing else in the library imports this package.
"""
