"""Operators for preparing language-model training data.

Nothing else in the package imports this subpackage. Each module holds one operator with a general
interface (texts, ids, spans and files in and out); ``queries`` applies them to whole tables.
"""
