"""Company and priority rules as column expressions.

All rules are plain conditional expressions (or a literal map lookup), so they
stay inside whole-stage code generation and need no shuffle or join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import profiles
from .text import ascii_fold, code_points


def company_by_account(author: Column, accounts: Mapping[str, str] | None = None,
                       default: str = profiles.COMPANY_DEFAULT) -> Column:
    """Company of an author id by exact text match against an account list.

    No trimming and no numeric reading: ``007`` or `` 115852`` are not in the
    list; a null author gets the default too.
    """
    accounts = profiles.COMPANY_ACCOUNTS if accounts is None else accounts
    if not accounts:
        return F.lit(default)
    lookup = F.create_map(*[F.lit(x) for kv in accounts.items() for x in kv])
    return F.coalesce(F.element_at(lookup, F.coalesce(author, F.lit(""))), F.lit(default))


def author_number(author: Column) -> Column:
    """The author id as a signed 64-bit integer, or null.

    Surrounding white space is ignored; the rest must be an optional minus
    sign and digits that fit in 64 bits.
    """
    return F.when(author.rlike("^\\s*-?[0-9]+\\s*$"), F.trim(author, F.lit(" \t\n\r\f\u000b")).try_cast("bigint"))


def company_by_modulo(author: Column, companies: Iterable[str] = profiles.MODULO_COMPANIES) -> Column:
    """Company from the numeric author id's remainder after division by 4.

    The remainder takes the dividend's sign (``-3 % 4 = -3``), and every
    remainder other than 0, 1 and 2 maps to the last company.  Non-numeric
    ids get null.
    """
    zero, one, two, other = tuple(companies)
    rem = author_number(author) % 4
    return (F.when(rem.isNull(), F.lit(None).cast("string"))
             .when(rem == 0, zero).when(rem == 1, one).when(rem == 2, two)
             .otherwise(other))


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(or_, [text.contains(w) for w in words])


def priority_by_keywords(text: Column, high: Iterable[str] = profiles.KEYWORDS_HIGH,
                         medium: Iterable[str] = profiles.KEYWORDS_MEDIUM,
                         ignore_case: bool = True, default: str = "NORMAL",
                         null_text: str | None = None) -> Column:
    """HIGH, MEDIUM or the default from keywords found anywhere in the text.

    Keywords match as substrings (``badge`` contains ``bad``).  With
    ``ignore_case`` only ASCII letters are folded.  ``null_text`` is the label
    of a null text.
    """
    haystack = ascii_fold(text) if ignore_case else text
    high = [w.lower() for w in high] if ignore_case else list(high)
    medium = [w.lower() for w in medium] if ignore_case else list(medium)
    # The folded text sits in the first (always evaluated) branch, so code
    # generation computes it once per row and reuses it in the later branch.
    return (F.when(_contains_any(haystack, high), "HIGH")
             .when(text.isNull(), F.lit(null_text))
             .when(_contains_any(haystack, medium), "MEDIUM")
             .otherwise(default))


def priority_keyword(text: Column) -> Column:
    """The keyword profile's priority: any ASCII case, null for null text."""
    return priority_by_keywords(text)


def priority_like(text: Column) -> Column:
    """The case-sensitive profile's priority: null text is NORMAL."""
    return priority_by_keywords(text, profiles.LIKE_HIGH, profiles.LIKE_MEDIUM,
                                ignore_case=False, null_text="NORMAL")


def priority_by_length(text: Column, high_over: int = profiles.LENGTH_HIGH_OVER,
                       medium_over: int = profiles.LENGTH_MEDIUM_OVER) -> Column:
    """HIGH over ``high_over`` code points, MEDIUM over ``medium_over``, else LOW."""
    n = code_points(text)
    return F.when(n > high_over, "HIGH").when(n > medium_over, "MEDIUM").otherwise("LOW")


def company_for(profile: profiles.Profile, author: Column) -> Column:
    """The profile's company rule applied to an author column."""
    if profile.company_rule == "modulo":
        return company_by_modulo(author)
    return company_by_account(author, profile.accounts)


def priority_for(profile: profiles.Profile, text: Column) -> Column:
    """The profile's priority rule applied to a text column."""
    rule = profile.priority_rule
    if rule == "length":
        return priority_by_length(text)
    if rule == "like":
        return priority_like(text)
    return priority_keyword(text)
