"""Every report and job with reference SQL equals DuckDB's answer over the same tables."""

import pytest

from cabflow.plans import operator_queries, pipeline, reports
from cabflow.plans.reference_sql import reference_sql, reports_with_sql

from tests.helpers import assert_rows_equal, data_dir, duckdb_over



def _defined_in(module):
    return [
        n for n in reports_with_sql()
        if getattr(getattr(module, n, None), "__module__", None) == module.__name__
    ]


JOB_NAMES = _defined_in(pipeline)
REPORT_NAMES = _defined_in(reports)
OPERATOR_NAMES = _defined_in(operator_queries)


def _check(spark, folder, fn, name):
    expected = duckdb_over(folder).execute(reference_sql(name)).fetchall()
    assert_rows_equal(fn(spark, folder).collect(), expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_reference_sql(spark, sf, name):
    _check(spark, data_dir(sf), getattr(reports, name), name)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, name):
    _check(spark, data_dir("sf0.001"), getattr(pipeline, name), name)


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_operator_matches_reference_sql(spark, name):
    _check(spark, data_dir("odd"), getattr(operator_queries, name), name)


def test_every_reference_statement_has_a_query():
    names = JOB_NAMES + REPORT_NAMES + OPERATOR_NAMES
    assert sorted(names) == sorted(reports_with_sql())
