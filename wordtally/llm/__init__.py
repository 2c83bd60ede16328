"""Preparation of text corpora for language-model training.

Each module holds one operator that takes a table of documents (an id and a text column) and
returns a DataFrame: de-duplication (``exact_copies``, ``near_copies``, ``repeated_passages``),
filters and scores (``toxicity``, ``quality_model``, ``perplexity_rules``, ``language_model``),
``pseudonyms`` for personal data, ``pieces`` for SentencePiece ids and ``packing`` of token
sequences.  ``url_rules`` judges pages by their URLs, ``source_audit`` compares sources by their
words, and ``manifest`` proves that rows belong to a table unchanged.  ``queries`` applies them to stored tables.
"""
