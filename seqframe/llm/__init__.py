"""Corpus preparation for language models: filtering, deduplication, mixing, search, encoding.

Operators take a table of documents with `doc_id` (an integer) and `text`. A word is a run of
characters other than space, tab, LF, VT, FF and CR, unless an operator specifies otherwise.
"""
