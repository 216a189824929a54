"""Every job that has DuckDB SQL stating its result matches it, on regular and odd tables."""

from pathlib import Path

import pytest

import telefeat
from telefeat.cli import JOBS
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SQL = {p.stem: p for p in sorted(Path(telefeat.__file__).parent.rglob("*.sql"))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, name, scale):
    base = data_dir(scale)
    got = JOBS[name](spark, base)
    want = duck(base).execute(SQL[name].read_text()).fetchall()
    assert_same_rows(got.collect(), want, f"{name}@{scale}")
