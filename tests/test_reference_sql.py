"""Every query with reference SQL returns the same rows as that SQL.

Run on the smallest table folder and on the folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

import pytest

from nearfield.plans import catalog
from nearfield.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.helpers import duck, rows

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_dir() / request.param
    if not path.exists():
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    expected = con.sql(SQL[name])
    got = getattr(catalog, name)(spark, str(folder))
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert rows(got.collect()) == rows(expected.fetchall())
