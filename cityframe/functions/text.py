"""Tokenising text into words.

Words are maximal runs of characters that are not white space.  White space is
the set Python's ``str.split()`` uses: the Unicode space separators (category
Zs), tab, line feed, vertical tab, form feed, carriage return, the information
separators U+001C-U+001F, U+0085 (next line), U+2028 and U+2029.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one or more white-space characters, as listed above.
WHITESPACE = "[\\p{Zs}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\u2028\\u2029]+"

# Characters that are neither letters nor digits, at either end of a token.
EDGE_PUNCTUATION = "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$"

# Tokens made only of the redaction letter x (XXXX, xx, ...).
REDACTION = "^[xX]+$"


def token_array(text: Column) -> Column:
    """Array of the non-empty white-space separated tokens of ``text``."""
    return F.filter(F.split(text, WHITESPACE), lambda t: t != F.lit(""))


def simple_lower(text: Column) -> Column:
    """Lower-case with Unicode simple case mapping.

    The JVM's full mapping differs from the simple one for two letters: capital
    I with dot above becomes two code points and a word-final capital sigma
    becomes a final sigma.  Both are mapped first, one to one.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def strip_edge_punctuation(token: Column) -> Column:
    """Remove leading and trailing characters that are not letters or digits."""
    return F.regexp_replace(token, EDGE_PUNCTUATION, "")


def casefold_token(token: Column) -> Column:
    """Lower-case a token and strip its surrounding punctuation."""
    return strip_edge_punctuation(simple_lower(token))
