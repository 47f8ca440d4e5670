"""Operators for training corpus preparation: extraction, language ID, deduplication, scoring, search and tokenization.

Nothing else in the library depends on this subpackage. ``queries`` runs each operator on a folder of tables.
"""
