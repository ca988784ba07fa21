"""Text and embedding preparation for LLM training: filtering, deduplication, search, tokenization and sharding.

The operators take DataFrames with ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``. ``queries`` applies each of
them to the tables in a data folder. Nothing else in fairweather depends on this package.
"""
