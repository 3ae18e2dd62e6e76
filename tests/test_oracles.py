"""Each query that has expected-result SQL returns the same rows as the SQL."""

import os

import duckdb
import pytest

from galecast.plans import queries
from galecast.plans.oracles import ORACLE_SQL
from tests.conftest import canonical

TABLES = ["track_lines", "advisory_feeds", "price_payloads", "price_series", "published_prices", "facilities",
          "weather_sites", "weather_payloads", "signal_log", "backtest_log"]


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    got = canonical(getattr(queries, name)(spark, folder).collect())
    want = canonical(run_sql(folder, ORACLE_SQL[name]))
    assert len(got) == len(want)
    assert got == want
