"""The same jobs on the odd copy of the tables: nulls, repeated rows, repeated keys, periods with missing parts."""

import os

import duckdb
import pytest

from .compare import assert_matches_sql
from .conftest import RAW_TABLES
from .test_audits import CASES as AUDIT_CASES
from .test_reports import CASES as REPORT_CASES

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

pytestmark = pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables next to the samples")


@pytest.fixture(scope="module")
def duck_odd():
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ODD}/{t}.parquet')")
    yield con
    con.close()


CASES = [(job, sql, ordered) for job, sql, ordered in REPORT_CASES] + [(job, sql, False) for job, sql in AUDIT_CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_tables(spark, duck_odd, job, sql, ordered):
    assert_matches_sql(job(spark, ODD), duck_odd, sql, ordered)
