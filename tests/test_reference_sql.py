"""Every table job against its reference SQL, on generated table sets."""

import duckdb
import pytest

from conftest import assert_same_rows, table_set
from tripnet.plans import jobs
from tripnet.plans.reference_sql import REFERENCE_SQL

TABLES = ("trip_rows", "station_records", "spool_lines")

# PageRank and the exports run many Spark jobs; they are checked on the
# smallest set and on the set with nulls and repeated rows.
SETS = ("sf0.001", "odd")


def reference_rows(table_dir: str, query: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    result = con.execute(query)
    return [c[0] for c in result.description], result.fetchall()


@pytest.mark.parametrize("table_name", SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, table_name):
    table_dir = table_set(table_name)
    df = getattr(jobs, name)(spark, table_dir)
    columns, expected = reference_rows(table_dir, REFERENCE_SQL[name])
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
