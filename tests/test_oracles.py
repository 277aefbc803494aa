"""Each query with reference SQL gives the same rows in Spark as the SQL on DuckDB."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from prorrata.oracles import oracle_queries
from prorrata.plans import jobs
from prorrata.sources.raw import RAW_TABLES

ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sf):
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(ORACLES[name]).fetchall()
    df = getattr(jobs, name)(spark, folder)
    cols = [c for c in df.columns]
    got = df.select(*cols).collect()
    assert _rows(got) == _rows(expected)
