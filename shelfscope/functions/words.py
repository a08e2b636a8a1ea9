"""Tokenize text into words and join word arrays back into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column, delimiter: str = " ") -> Column:
    """Split ``text`` on the regex ``delimiter``, keeping all tokens unchanged, including empty ones."""
    return F.split(text, delimiter)


def distinct_words(text: Column, delimiter: str = " ") -> Column:
    """Return the distinct tokens of ``text`` (its basket) in order of first occurrence."""
    return F.array_distinct(split_words(text, delimiter))


def join_words(words: Column) -> Column:
    """Join ``words`` with single spaces."""
    return F.array_join(words, " ")


def contains_all(basket: Column, words: Column) -> Column:
    """Return whether ``basket`` contains every element of ``words``."""
    return F.forall(words, lambda word: F.array_contains(basket, word))
