"""Check that each job with a reference SQL file returns the same result as running that query in DuckDB."""

from pathlib import Path

import pytest

import cardmill
from cardmill.jobs import find_jobs
from tests.support.compare import assert_same_rows, query_export

SQL_FILES = {
    path.stem: path for path in sorted(Path(cardmill.__file__).parent.rglob("*.sql"))
}
SQL_FILES["stream_screening"] = SQL_FILES["screen_transactions"]


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(spark, export, name):
    expected = query_export(export.folder, SQL_FILES[name].read_text())
    result = find_jobs()[name](spark, export.folder)
    assert expected, "the tables must give the job something to find"
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
