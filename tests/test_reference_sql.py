"""Every job that has reference SQL returns exactly the SQL's rows."""

import pytest

from tillbook.jobs import JOBS
from tillbook.plans import reference_sql, reference_sql_names

from support import assert_same_rows, data_dir

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(JOBS[name](spark, path), path, reference_sql(name))
