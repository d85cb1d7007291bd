"""Data-quality checks on raw messages.

All checks of a table share one aggregation pass; the result is unpivoted to
``(check_name, column_name, observed, threshold, passed)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_points, is_blank

# (check, column, observed expression, threshold, passes-when)
Check = tuple[str, str, Column, float, str]

RESULT_COLUMNS = ("check_name", "column_name", "observed", "threshold", "passed")


def completeness(column: str) -> Check:
    """Null values of a column; passes at zero (empty strings are values)."""
    return ("completeness", column, F.count_if(F.col(column).isNull()), 0.0, "eq")


def blank_author(column: str = "author_id") -> Check:
    """Non-null values that are empty or only white space; passes at zero."""
    return ("blank_author", column, F.count_if(F.col(column).isNotNull() & is_blank(F.col(column))), 0.0, "eq")


def text_uniqueness(column: str = "text", threshold: float = 0.5) -> Check:
    """Distinct non-null values over all rows; passes strictly above threshold."""
    ratio = F.try_divide(F.count_distinct(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    return ("text_uniqueness", column, ratio, threshold, "gt")


def short_text(column: str = "text", min_len: int = 2) -> Check:
    """Non-null values shorter than ``min_len`` code points; passes at zero."""
    return ("short_text", column, F.count_if(code_points(F.col(column)) < min_len), 0.0, "eq")


def raw_checks() -> list[Check]:
    """Every check of the raw export, in report order."""
    return [completeness("author_id"), completeness("created_at"), completeness("text"),
            blank_author(), text_uniqueness(), short_text()]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks in one aggregation and return one row per check."""
    aggs = [c[2].cast("double").alias(f"m{i}") for i, c in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = []
    for i, (name, column, _, threshold, rule) in enumerate(checks):
        observed = F.col(f"m{i}")
        passed = observed == F.lit(threshold) if rule == "eq" else observed > F.lit(threshold)
        rows.append(F.struct(F.lit(name).alias("check_name"), F.lit(column).alias("column_name"),
                             observed.alias("observed"), F.lit(threshold).cast("double").alias("threshold"),
                             F.coalesce(passed, F.lit(False)).alias("passed")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
