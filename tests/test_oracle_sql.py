"""Each report that has a SQL statement beside it returns what DuckDB returns.

A plan module states the result of a report ``name`` as the constant
``NAME_SQL``, written for DuckDB over views named like the stored tables.
The report runs in Spark over the same tables; both results are compared as
sorted rows, doubles to 6 places.  Two table sets are used: the smallest
scale and the set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from newslean.plans import article_reports, jobs, lexicon_reports, search_reports, stream_jobs, vector_reports
from tests.conftest import sorted_rows

MODULES = [article_reports, jobs, lexicon_reports, search_reports, stream_jobs, vector_reports]
TABLE_SETS = ["sf0.001", "odd"]


def _pairs():
    out = []
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(module, name, None)
                # Statements imported from another module belong to that module's report.
                if fn is not None and fn.__module__ == module.__name__:
                    out.append(pytest.param(fn, getattr(module, attr), id=name))
    return out


@pytest.fixture(scope="module")
def duck_views(data_root):
    duckdb = pytest.importorskip("duckdb")
    cons = {}
    for tables in TABLE_SETS:
        folder = os.path.join(data_root, tables)
        if not os.path.isdir(folder):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
        cons[tables] = (folder, con)
    yield cons
    for _, con in cons.values():
        con.close()


def test_every_statement_names_a_report():
    assert len(_pairs()) >= 30


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("report,sql", _pairs())
def test_report_equals_sql(spark, duck_views, tables, report, sql):
    if tables not in duck_views:
        pytest.skip(f"no {tables} tables")
    folder, con = duck_views[tables]
    df = report(spark, folder)
    got = [r.asDict(recursive=True) for r in df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    want = [dict(zip(df.columns, row)) for row in res.fetchall()]
    assert sorted_rows(got, df.columns) == sorted_rows(want, df.columns)
