"""Every job with reference SQL returns the same multiset of rows as that SQL."""

import pytest

from lethe import jobs
from lethe.oracle import oracle_queries

from .compare import diff, duck, duck_rows, spark_rows

ORACLES = oracle_queries()
DATASETS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, tables_root, name, dataset):
    tables_dir = tables_root / dataset
    if not tables_dir.exists():
        tables_dir = tables_root.parent / dataset
    if not tables_dir.exists():
        pytest.skip(f"no {dataset} tables")
    job = getattr(jobs, name)
    got = spark_rows(job(spark, str(tables_dir)))
    want = duck_rows(duck(tables_dir), ORACLES[name])
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}@{dataset}: {sum(got.values())} vs {sum(want.values())} rows; spark-only {only_spark}; sql-only {only_sql}"
