"""Queries that plain SQL can state, compared with their reference SQL run by DuckDB."""

import os

import duckdb
import pytest

from tieout.plans import files
from tieout.plans.reference_sql import DISCOVER_REPORTS, FINGERPRINT_FILES, MISSING_REPORTS

CASES = [
    (files.discover_reports, DISCOVER_REPORTS),
    (files.missing_reports, MISSING_REPORTS),
    (files.fingerprint_files, FINGERPRINT_FILES),
]


def _rows(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=["discover_reports", "missing_reports", "fingerprint_files"])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW report_files AS SELECT * FROM read_parquet('{folder}/report_files.parquet')")
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    expected = _rows(expected.fetchall())
    actual = query(spark, folder)
    assert actual.columns == names
    assert _rows(actual.collect()) == expected
