"""Every catalog run that reference SQL can state, compared with DuckDB over the same tables."""

import os

import pytest

from marketgrid import catalog
from marketgrid.catalog_sql import REFERENCE_SQL
from marketgrid.operators.scaling import BaselineError

from compare import diff, duckdb_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    try:
        result = getattr(catalog, name)(spark, path)
    except BaselineError:
        # Publishing refuses an index without exactly one stored baseline; that must be the case here.
        _, bad = duckdb_rows(path, "SELECT index_name FROM index_baselines GROUP BY index_name HAVING count(*) <> 1")
        assert bad
        return
    assert diff(result, path, REFERENCE_SQL[name], places=4) == ""
