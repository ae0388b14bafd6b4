from pathlib import Path

import pytest

import fleetwatch
from compare import duckdb_rows, spark_rows
from fleetwatch.plans import jobs

SQL_DIR = Path(fleetwatch.__file__).parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_equals_reference_sql(spark, data_root, which, name):
    data_dir = f"{data_root}/{which}"
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    cols = df.columns
    want = duckdb_rows(data_dir, (SQL_DIR / f"{name}.sql").read_text(), cols)
    got = spark_rows(df, cols)
    assert got == want
