"""Operators that turn a raw text corpus into training data for language models.

A corpus is any DataFrame with a bigint ``doc_id`` and a ``text`` column. All operators treat null
text as empty, split words on ASCII whitespace, and process texts in full without truncation.
"""
