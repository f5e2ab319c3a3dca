"""Every stored-table job that has a reference statement returns exactly its rows."""

from __future__ import annotations

import os

import pytest

from tables import data_root, duck, rows_of_duck, rows_of_spark
from tidemark.plans import reference_sql, reference_sql_names
from tidemark.plans.catalog import JOBS

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="module")
def connections():
    return {f: duck(_folder(f)) for f in FOLDERS if os.path.isdir(_folder(f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n in JOBS])
def test_job_equals_reference(spark, connections, name, folder):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    df = JOBS[name](spark, _folder(folder))
    cols, want = rows_of_duck(connections[folder], reference_sql(name))
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) > 0
    assert got == want
