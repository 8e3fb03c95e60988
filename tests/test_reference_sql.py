"""Every query with reference SQL returns exactly what the SQL returns."""

import os

import pytest

from gamepulse import suite
from gamepulse.plans import queries_with_sql, reference_sql
from tests.paths import data_root
from tests.duck import run_sql, same_rows


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", queries_with_sql())
def test_matches_reference_sql(spark, name, sample):
    folder = os.path.join(data_root(), sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample} sample")
    df = getattr(suite, name)(spark, folder)
    cols, expected = run_sql(folder, reference_sql(name))
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
