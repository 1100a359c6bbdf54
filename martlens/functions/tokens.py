"""Whitespace tokenizing as the classic word-count job does it.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed.  Nothing else separates tokens: vertical tab,
no-break space and other Unicode spaces stay inside them (so Java's ``\\s``
is not used).  Case, punctuation and emoji are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token separators: space, tab, line feed, carriage return, form feed.
SEPARATORS = "[ \\t\\n\\r\\f]+"


def tokens(text: Column | str) -> Column:
    """An array of the tokens of ``text``; empty for null or blank text."""
    parts = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                    SEPARATORS)
    return F.array_remove(parts, "")
