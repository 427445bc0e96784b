"""Prepare text corpora for language model training: extraction, filtering, deduplication, scrubbing and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Each reads only the columns it references,
so additional columns can have any name. Nothing else in the library depends on this package.
"""
