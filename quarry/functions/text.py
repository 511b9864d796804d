"""Text expressions: address normalisation and the token cleaner for reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_address(c) -> Column:
    """Trim, collapse white space runs to one space, upper-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def address_features(addr: Column) -> dict[str, Column]:
    """Block or intersection, street suffix (last two characters) and digits."""
    return {
        "has_block": F.upper(addr).contains("BLOCK"),
        "suffix": F.substring(addr, -2, 2),
        "has_digit": addr.rlike("[0-9]"),
        "is_intersection": addr.contains("/"),
    }


# Contractions split off as their own tokens, in the order they are handled.
CONTRACTIONS = ["'s", "'ve", "n't", "'re", "'d", "'ll"]
# Punctuation kept as tokens.
PUNCTUATION = [",", "!", "(", ")", "?"]


def clean_tokens(c) -> Column:
    """Lower-case word and punctuation tokens.

    In order: every character other than ASCII letters, digits, ( ) , ! ? '
    and ` becomes a space; contractions get a space before them; the kept
    punctuation gets a space on each side; white space runs collapse; trim;
    lower-case; split on spaces.  Empty text gives an empty array.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, r"[^A-Za-z0-9(),!?'`]", " ")
    for t in CONTRACTIONS:
        s = F.replace(s, F.lit(t), F.lit(" " + t))
    for p in PUNCTUATION:
        s = F.replace(s, F.lit(p), F.lit(f" {p} "))
    s = F.lower(F.trim(F.regexp_replace(s, r"\s+", " ")))
    return F.array_remove(F.split(s, " "), "")
