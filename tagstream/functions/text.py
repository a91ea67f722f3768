"""Text patterns and column expressions for cleaning and tokenising posts.

All patterns are Java regular expressions, evaluated inside the JVM by
``regexp_replace`` / ``split`` so that no Python runs per row.

Python's ``\\s``, ``\\d`` and ``\\w`` are Unicode-aware while Java's are not, so
the classes are spelled out with Unicode properties.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: U+0009..U+000D, U+001C..U+001F, U+0085 and categories Zs, Zl, Zp.
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Word characters: Unicode letters and numbers (categories L and N) and '_'.
WORD = r"\p{L}\p{N}_"

SPACE = f"[{WS}]"
# Deleted by the light cleaning: ASCII apostrophes and decimal digits of any script.
DROP = r"['\p{Nd}]"
# One-word parenthetical asides such as "(yeah)", "(x2)" or "( )".
ASIDE = rf"\([{WORD}]*[{WS}]*\)"
# Anything that is not a word character, white space or an ASCII apostrophe.
PUNCT = rf"[^{WORD}{WS}']"
# Anything that cannot be part of a hashtag-like term.
NON_TERM = rf"[^{WORD}#]"
# Line breaks: CRLF is one break, lone CR or LF are breaks.
EOL = r"\r\n|\r|\n"
# Valid time of day HH:MM:SS.
HMS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A decimal number with optional sign, fraction and exponent, spaces around allowed.
DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Polarity threshold: one side must outweigh the other 5:4.
DEFAULT_RATIO = Fraction(5, 4)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_light(c: str | Column) -> Column:
    """Delete ASCII apostrophes and decimal digits, then map each white-space character to a space.

    Case, punctuation, '#' and runs of spaces are kept, so the result is never
    longer than the input and cleaning is idempotent.
    """
    return F.regexp_replace(F.regexp_replace(col_of(c), DROP, ""), SPACE, " ")


def strip_punctuation(c: str | Column) -> Column:
    """Replace every character that cannot be part of a term with a space."""
    return F.regexp_replace(col_of(c), NON_TERM, " ")


def clean_heavy(c: str | Column, marker: str = "chorus") -> Column:
    """Prose cleaning: drop one-word asides, the case-sensitive ``marker``, punctuation; then clean lightly."""
    x = F.regexp_replace(col_of(c), ASIDE, "")
    if marker:
        x = F.replace(x, F.lit(marker), F.lit(""))
    x = F.regexp_replace(x, PUNCT, " ")
    return clean_light(x)


def space_tokens(c: str | Column) -> Column:
    """Cut at every U+0020 space, keeping empty pieces (n spaces give n-1 empty tokens)."""
    return F.split(col_of(c), " ", -1)


def word_tokens(c: str | Column) -> Column:
    """Cut at runs of spaces and drop empty pieces."""
    return F.filter(F.split(col_of(c), " +", -1), lambda t: t != "")


def text_lines(c: str | Column) -> Column:
    """Split text into lines at CRLF, CR or LF, keeping empty pieces."""
    return F.split(col_of(c), EOL, -1)


def polarity(pos: str | Column, neg: str | Column, ratio: Fraction | float = DEFAULT_RATIO) -> Column:
    """1 when pos > ratio*neg, -1 when neg > ratio*pos, else 0; exact integer comparison.

    Null counts give a null polarity.
    """
    r = Fraction(ratio).limit_denominator(10**6)
    p, n = col_of(pos), col_of(neg)
    num, den = F.lit(r.numerator), F.lit(r.denominator)
    return (F.when(p.isNull() | n.isNull(), F.lit(None))
            .when(p * den > n * num, F.lit(1))
            .when(n * den > p * num, F.lit(-1))
            .otherwise(F.lit(0))).cast("int")


def is_hashtag(t: Column) -> Column:
    """A token that starts with '#' and has at least one more character."""
    return t.startswith("#") & (F.length(t) >= 2)
