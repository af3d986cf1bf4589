"""Every report with an SQL statement of its result matches it, row for row."""

from __future__ import annotations

import pytest

from changelens.plans import sql as report_sql
from changelens.reports import REPORTS
from tests.compare import diff, duck, duck_rows, spark_rows


def report(name):
    return REPORTS[name]


@pytest.mark.parametrize("name", report_sql.names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    from tests.conftest import scale_dir

    data_dir = scale_dir(scale)
    df = report(name)(spark, data_dir)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck(data_dir), report_sql.statement(name), cols)
    assert got == want, diff(got, want)
