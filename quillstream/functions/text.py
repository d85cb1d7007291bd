"""Text measurements and checks, on the untouched text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python's str.isspace() treats as white space: ASCII tab to
# carriage return, the four separators U+001C..U+001F, space, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_BLANK = f"^{WHITE_SPACE_CLASS}*$"


def code_points(text: Column) -> Column:
    """Length in Unicode code points; null for null text.

    Emoji of one code point count 1, joined emoji count each code point and
    HTML entities are not decoded.
    """
    return F.char_length(text)


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space (never trims)."""
    return text.rlike(_BLANK)


def nonempty(text: Column) -> Column:
    """True for a non-null text with at least one character."""
    return text.isNotNull() & (F.length(text) > 0)


# The only code points outside ASCII whose lower case contains an ASCII letter
# are U+212A KELVIN SIGN (lower case "k") and U+0130 (lower case "i" followed
# by a combining dot, which cannot complete an ASCII word that continues).
KELVIN_SIGN = "\u212a"


def ascii_fold(text: Column) -> Column:
    """Text for ASCII case-insensitive substring tests of ASCII words.

    Equal to folding only A-Z to a-z as far as finding ASCII keywords goes:
    Spark's ``lower`` also folds other scripts, which never yields an ASCII
    letter except for the Kelvin sign, so that is replaced first by a
    character that matches no keyword.  ``lower`` runs far faster than a
    per-character ``translate``.
    """
    return F.lower(F.replace(text, F.lit(KELVIN_SIGN), F.lit("\ufffd")))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
