"""Word tokenisation as column expressions.

A line is lower-cased with Unicode default rules and split at every maximal run
of characters other than ASCII letters, digits and underscore.  Splitting keeps
empty pieces (a line starting with a separator has an empty piece 0), so a
piece's index is its position in the line; empty pieces are dropped later.
"""

from pyspark.sql import Column, functions as F

# Everything that is not a word character: ASCII a-z, 0-9 and underscore.
WORD_SEPARATOR = r"[^a-z0-9_]+"


def token_pieces(text: Column | str) -> Column:
    """array<string> of the pieces of the lower-cased text; null for null text."""
    return F.split(F.lower(F.col(text) if isinstance(text, str) else text), WORD_SEPARATOR)


def tokens_of(text: Column | str) -> Column:
    """array<string> of the non-empty tokens; an empty array for null text."""
    pieces = token_pieces(text)
    return F.coalesce(F.filter(pieces, lambda p: p != ""), F.array().cast("array<string>"))
