"""Balance steps against a brute-force recomputation with Python decimals."""

import math
import os
import statistics
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketgrid import catalog
from marketgrid.operators import balance, panel
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store

LIMIT = Decimal(10) ** 8


def D(x):
    """Half-up to hundredths as decimal(10,2); None on overflow."""
    if x is None:
        return None
    value = Decimal(repr(x)) if isinstance(x, float) else Decimal(x)
    q = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= LIMIT else q


def brute_force(grid_rows, n_districts):
    totals = defaultdict(int)
    for r in grid_rows:
        totals[(r.ym, r.district_code)] += r.establishments
    share = {}
    for i, r in enumerate(grid_rows):
        total = totals[(r.ym, r.district_code)] or 1
        share[i] = D(r.establishments / total * 10000.0)
    by_cat = defaultdict(Decimal)
    for i, r in enumerate(grid_rows):
        by_cat[(r.ym, r.cat_major, r.cat_mid, r.cat_minor)] += share[i]
    gaps = defaultdict(list)
    for i, r in enumerate(grid_rows):
        others = None if n_districts == 1 else D((by_cat[(r.ym, r.cat_major, r.cat_mid, r.cat_minor)] - share[i])
                                                 / Decimal(n_districts - 1))
        if others is not None and share[i] is not None:
            gaps[(r.ym, r.year, r.quarter, r.district_code)].append(share[i] - others)
    ratios = {}
    for key, values in gaps.items():
        avg6 = (sum(values) / len(values)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        mean = D(avg6 * 10000)
        sd = D(statistics.stdev([float(v) for v in values]) * 10000.0) if len(values) > 1 else None
        if sd == 0:
            sd = Decimal("0.01")
        ratio = None if mean is None or sd is None else D(float(mean) / float(sd) * 1000000.0)
        ratios[key] = ratio
    per_quarter = defaultdict(list)
    for (ym, year, quarter, district), ratio in ratios.items():
        if ratio is not None:
            per_quarter[(year, quarter, district)].append(ratio)
    out = {}
    for (ym, year, quarter, district) in ratios:
        values = per_quarter.get((year, quarter, district))
        out[(ym, district)] = (None if not values else
                               D((sum(values) / len(values)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_balance_matches_brute_force(spark, data_root, folder):
    reg = Registers(spark, os.path.join(data_root, folder))
    store = Store(spark, tempfile.mkdtemp(prefix="marketgrid-balance-"))
    counts = catalog._counts(reg, store, catalog.QUARTER)
    grid = panel.densify_category_quarter(counts, reg.districts, reg.categories, catalog.QUARTER,
                                          with_district_count=True)
    rows = grid.collect()
    expected = brute_force(rows, rows[0].n_districts)
    got = {(r.ym, r.district_code): r.balance for r in balance.balance_index(grid).collect()}
    assert set(got) == set(expected)
    mismatched = [k for k in got if got[k] != expected[k]]
    assert not mismatched, [(k, got[k], expected[k]) for k in mismatched[:5]]
    assert any(v is not None and not math.isclose(float(v), 0.0) for v in got.values())
