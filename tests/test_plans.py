"""Physical plans: JVM-side expressions, no needless shuffles, pruned scans."""

from __future__ import annotations

import pytest

from quillstream.plans import checking, formats, labelling, reporting


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [labelling.priority_keywords, labelling.priority_like, labelling.text_length,
                                 labelling.enrich, checking.validate_text, formats.minute_key],
                         ids=lambda j: j.__name__)
def test_row_rules_do_not_shuffle(spark, small_tables, job):
    assert "Exchange" not in plan(job(spark, small_tables))


def test_report_scans_only_needed_columns(spark, small_tables):
    text = plan(reporting.company_stats(spark, small_tables))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<text_length:int,company:string,priority:string>"


def test_latest_messages_is_a_top_k_not_a_sort(spark, small_tables):
    text = plan(reporting.latest_messages(spark, small_tables))
    assert "TakeOrderedAndProject" in text
