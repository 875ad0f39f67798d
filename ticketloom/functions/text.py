"""Column expressions for free text and manually entered names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal

# All Unicode whitespace characters. By default, Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Lowercase the text and tokenize it into runs of a-z, in order. Null gives an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(f"[a-z]{{{min_length},}}"), 0)


def match_canonical_name(text: Column | str, names: Sequence[str]) -> Column:
    """Return the entry of `names` that matches the text case-insensitively, or null."""
    name_lookup = complex_literal(
        {name.lower(): name for name in names}, "map<string,string>"
    )
    return F.try_element_at(name_lookup, F.lower(text))
