"""Each job that has a SQL statement returns exactly the statement's rows."""

import pytest

from talentlake.plans import jobs
from talentlake.plans.sql import sql_statements
from tests.conftest import data_dir
from tests.rows import TABLES, duckdb_rows, spark_rows

STATEMENTS = sql_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name, folder):
    d = data_dir(folder)
    got = getattr(jobs, name)(spark, d)
    cols, want = duckdb_rows(d, STATEMENTS[name], TABLES)
    assert got.columns == cols
    have = spark_rows(got)
    missing = want - have
    extra = have - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
