"""Every query that has reference SQL beside its code matches DuckDB running that SQL."""

from pathlib import Path

import pytest

import compare
from cratedig import jobs

LIB = Path(__file__).resolve().parents[1] / "cratedig"
SQL_FILES = sorted(LIB.glob("*/*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sql_file, scale):
    folder = str(data_root / scale)
    if not Path(folder).is_dir():
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, sql_file.stem)(spark, folder)
    rows = df.collect()
    cols, expected = compare.duckdb_rows(folder, sql_file.read_text())
    assert df.columns == cols
    assert compare.as_bag(rows) == compare.as_bag(expected), compare.diff(rows, expected)


def test_every_reference_sql_has_a_job():
    assert SQL_FILES
    for f in SQL_FILES:
        assert hasattr(jobs, f.stem), f.stem
