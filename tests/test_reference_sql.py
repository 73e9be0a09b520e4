"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from tests.conftest import table_dir
from tests.oracle import assert_same_rows
from walletyield import jobs
from walletyield.operators import reference_sql, reference_sql_names


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, tables):
    folder = table_dir(data_root, tables)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), folder, reference_sql(name))
