"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from dramatis.functions.text import (
    TOKEN_PATTERN,
    blank,
    ngrams,
    normalize_label,
    strip_space,
    tokens,
)

__all__ = ["TOKEN_PATTERN", "blank", "ngrams", "normalize_label", "strip_space", "tokens"]
