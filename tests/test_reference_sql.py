"""Every job that has reference SQL returns exactly the rows of that SQL,
on the regular tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from careloom import jobs, reference_sql
from tests.oracle import assert_matches_sql

NAMES = sorted(reference_sql.sql_files())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_mid, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert_matches_sql(df, sf_mid, reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, reference_sql.load(name))
