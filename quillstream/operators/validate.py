"""Row checks and quarantine.

Each rule is a boolean column; a rule list is folded into one ``when`` chain
that names the first failed rule, so a table is checked in a single pass and
split into valid and rejected rows without re-reading it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profiles
from ..functions.payload import json_falsy
from ..functions.text import code_points, is_blank, nonempty
from ..functions.times import parse_iso_time, parse_source_time

Rule = tuple[str, Column]   # (reason, failed-condition)


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule whose condition holds, null when none does."""
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def text_rules(text: Column, max_len: int = profiles.MAX_TEXT_LEN,
               empty: str = "text_empty", too_long: str = "text_too_long") -> list[Rule]:
    """Null, empty or blank text; then more than ``max_len`` code points."""
    return [(empty, text.isNull() | is_blank(text)), (too_long, code_points(text) > max_len)]


def export_rules(author: str = "author_id", created: str = "created_at", text: str = "text",
                 max_author: int | None = None, instant: str | None = None) -> list[Rule]:
    """Rules a CSV export row must pass to become a message.

    The author must be a non-empty string (blank passes), the time must parse
    in one of the source forms and the text must be non-blank and at most 280
    code points.  ``max_author`` adds the stored table's author length limit;
    ``instant`` names a column already holding the parsed time, so the time
    is parsed once per row.
    """
    rules: list[Rule] = [("author_missing", ~nonempty(F.col(author)))]
    if max_author is not None:
        rules.append(("author_too_long", code_points(F.col(author)) > max_author))
    parsed = F.col(instant) if instant else parse_source_time(F.col(created))
    rules.append(("bad_time", parsed.isNull()))
    return rules + text_rules(F.col(text))


def text_reason(text: Column) -> Column:
    """``empty`` for null/empty/blank text, ``too_long`` over 280, else null."""
    return first_failure(text_rules(text, empty="empty", too_long="too_long"))


def quarantine(df: DataFrame, rules: Sequence[Rule], reason: str = "reject_reason") -> DataFrame:
    """Add the first failed rule as ``reason`` (null for valid rows)."""
    return df.withColumn(reason, first_failure(rules))


def split_valid(checked: DataFrame, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Valid rows (reason dropped) and rejected rows (reason kept)."""
    return checked.where(F.col(reason).isNull()).drop(reason), checked.where(F.col(reason).isNotNull())


# ---- enriched-topic records -------------------------------------------------

def required_rules(fields: Sequence[str] = ("author_id", "created_at", "text")) -> list[Rule]:
    """A field fails when absent, null, empty, false or zero (typed decode)."""
    return [(f, json_falsy(F.col(f), F.col(f"{f}_type"))) for f in fields]


def labels_valid(company: Column, priority: Column,
                 companies: Sequence[str] = profiles.ALLOWED_COMPANIES,
                 priorities: Sequence[str] = profiles.ALLOWED_PRIORITIES) -> Column:
    """True when both labels are null/empty or exactly an allowed value."""
    c = F.nullif(company, F.lit(""))
    p = F.nullif(priority, F.lit(""))
    return (c.isNull() | c.isin(list(companies))) & (p.isNull() | p.isin(list(priorities)))


def consumer_rules(require_string_author: bool = True, max_author: int | None = profiles.MAX_AUTHOR_LEN,
                   time_parser=parse_iso_time, companies: Sequence[str] = profiles.ALLOWED_COMPANIES,
                   priorities: Sequence[str] = profiles.ALLOWED_PRIORITIES, instant: str | None = None) -> list[Rule]:
    """Rules of the enriched-topic consumer, in the order it applies them.

    Works on a typed decode of ``author_id, created_at, text`` plus the text
    columns ``company`` and ``priority``: a required field is missing, the
    author is not a JSON string or too long, the time does not parse, a label
    is not allowed, the text is blank or too long.
    """
    author = F.col("author_id")
    missing = reduce(or_, [c for _, c in required_rules()])
    bad_author = F.lit(False)
    if require_string_author:
        bad_author = bad_author | (F.col("author_id_type") != "STRING")
    if max_author is not None:
        bad_author = bad_author | (code_points(author) > max_author)
    return [
        ("missing_field", missing),
        ("bad_author", bad_author),
        ("bad_time", (F.col(instant) if instant else time_parser(F.col("created_at"))).isNull()),
        ("bad_label", ~labels_valid(F.col("company"), F.col("priority"), companies, priorities)),
        ("bad_text", is_blank(F.col("text")) | (code_points(F.col("text")) > profiles.MAX_TEXT_LEN)),
    ]


def constraint_violation(author: Column, created: Column, text: Column, company: Column,
                         priority: Column) -> Column:
    """First stored-table constraint a row breaks, null if none.

    ``created`` is the parsed instant; lengths count code points; empty strings
    are values, not nulls.
    """
    return first_failure([
        ("author_id_null", author.isNull()),
        ("created_at_null", created.isNull()),
        ("text_null", text.isNull()),
        ("author_id_too_long", code_points(author) > profiles.MAX_AUTHOR_LEN),
        ("company_too_long", code_points(company) > profiles.MAX_COMPANY_LEN),
        ("priority_too_long", code_points(priority) > profiles.MAX_PRIORITY_LEN),
    ])
