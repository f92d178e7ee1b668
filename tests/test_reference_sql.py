"""Every job that ships reference SQL returns exactly what the SQL computes."""

import os
from importlib import resources

import pytest

from tests.helpers import assert_same_rows, duck
from tidemark.plans import jobs

SQL_DIR = resources.files("tidemark.plans").joinpath("sql")
NAMES = sorted(f.name[:-4] for f in SQL_DIR.iterdir() if f.name.endswith(".sql"))
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    job = getattr(jobs, f"{name}_job")
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, SQL_DIR.joinpath(f"{name}.sql").read_text())
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(df.collect(), expected, f"{name}@{dataset}")
