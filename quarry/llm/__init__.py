"""Operators for preparing language-model training corpora.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables of documents and conversations.
"""
