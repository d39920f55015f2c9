"""Tokenizing and cleaning text with built-in Spark expressions.

Screenplays mix Chinese, which has no spaces between words, with space-separated languages. A
token is therefore one Han character, one run of other letters and digits, or one punctuation
mark or symbol. Keeping punctuation as tokens stops a multi-token term from matching across a
clause boundary. Text is lower-cased before tokenizing, and white space is never a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character | a run of non-Han letters and digits | one punctuation mark or symbol.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+|[\p{P}\p{S}]"

# Unicode-aware white space, so full-width and no-break spaces count too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ONLY_SPACE = r"(?U)^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of lower-cased tokens; an empty array for NULL text."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def ngrams(toks: Column | str, n: int) -> Column:
    """Array of the ``n``-token terms of ``toks``, each joined by one space, in text order."""
    t = _col(toks)
    none = F.array().cast("array<string>")
    grams = t
    for k in range(2, n + 1):
        # The term before has one token less; its last one has no token left to go with it.
        longer = F.zip_with(grams, F.slice(t, k, F.size(t)), lambda term, tok: F.concat_ws(" ", term, tok))
        grams = F.slice(longer, 1, F.size(t) - k + 1)
    # A slice cannot have a negative length, so short token lists must be handled before it.
    return F.when(F.size(t) >= n, grams).otherwise(none)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_label(c: Column | str) -> Column:
    """Lower-case a label and strip its surrounding white space."""
    return F.lower(strip_space(c))


def blank(c: Column | str) -> Column:
    """True when the text is NULL or consists of white space only."""
    col = _col(c)
    return col.isNull() | col.rlike(_ONLY_SPACE)
