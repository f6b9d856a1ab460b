"""Operators that prepare text and vectors for language-model training.

Every operator takes a DataFrame and returns one; ``queries`` applies them to
whole tables.  Nothing outside this subpackage imports it.
"""
