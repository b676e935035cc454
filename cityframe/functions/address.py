"""Normalising parking-ticket addresses: county codes, house numbers, street sides."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# County aliases as they appear on tickets, lower-cased, and the borough code each
# stands for: 1 Manhattan, 2 Bronx, 3 Brooklyn, 4 Queens, 5 Staten Island.
COUNTY_ALIASES: dict[str, int] = {
    "man": 1, "mh": 1, "mn": 1, "newy": 1, "new": 1, "y": 1, "ny": 1,
    "bronx": 2, "bx": 2,
    "bk": 3, "k": 3, "king": 3, "kings": 3,
    "q": 4, "qn": 4, "qns": 4, "qu": 4, "queen": 4,
    "r": 5, "richmond": 5,
}


def county_key(county: Column) -> Column:
    """County text lower-cased but not trimmed (the lookup key)."""
    return F.lower(county)


def recode(key: Column, mapping: dict[str, int] | None = None) -> Column:
    """Look ``key`` up in a small literal dictionary; unknown keys give null.

    The dictionary becomes a literal map folded into the plan, so the lookup is
    a hash probe inside generated code.  Use a broadcast join for dictionaries
    that are too large to be literals.
    """
    mapping = COUNTY_ALIASES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, key)


def borocode(county: Column, mapping: dict[str, int] | None = None) -> Column:
    """Borough code of a raw county text (lower-cased, untrimmed), or null."""
    return recode(county_key(county), mapping).cast("int")


def _digits_to_int(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def house_number(text: Column, strip_letters: bool = True) -> Column:
    """House number as an int.

    Hyphens are removed (Queens-style ``123-45`` is 12345), and with
    ``strip_letters`` ASCII letters too (``12A`` is 12).  What remains, trimmed,
    must be digits that fit an int; anything else (``12 1/2``, ``N/A``) is null.
    ``strip_letters=False`` is the source-compatible rule, where a number with a
    letter is null.
    """
    pattern = "[-A-Za-z]" if strip_letters else "-"
    return _digits_to_int(F.regexp_replace(text, pattern, ""))


def range_bound(text: Column) -> Column:
    """A segment's house-number bound as an int (hyphens removed, digits only)."""
    return _digits_to_int(F.regexp_replace(text, "-", ""))


def odd_flag(number: Column) -> Column:
    """0 for an even house number, 1 otherwise (a null number is flagged odd)."""
    return F.when(F.pmod(number, F.lit(2)) == 0, F.lit(0)).otherwise(F.lit(1))


def street_side(number: Column) -> Column:
    """'left' for odd numbers, 'right' for even ones, null for null."""
    return F.when(number.isNull(), F.lit(None).cast("string")) \
        .when(F.pmod(number, F.lit(2)) == 0, F.lit("right")).otherwise(F.lit("left"))
