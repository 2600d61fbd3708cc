"""Properties: date parsing against a plain statement of the rule, and index invariants."""

import os
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketgrid import catalog
from marketgrid.functions.dates import date_month, is_valid_date_text
from marketgrid.operators import balance, panel
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store


def month_of(text):
    """The date rule in plain Python: ASCII digits with an optional fraction, eight-digit integer."""
    if text is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return None
    digits = text.split(".")[0].lstrip("0")
    return int(digits[:6]) if len(digits) == 8 else None


date_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.- ", max_size=12),
    st.builds(lambda y, m, d, frac: f"{y:04d}{m:02d}{d:02d}{frac}",
              st.integers(0, 9999), st.integers(0, 99), st.integers(0, 99),
              st.sampled_from(["", ".0", ".5", ".", ".00"])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_texts, min_size=1, max_size=200))
def test_date_month_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.m, r.ok) for r in df.select(date_month(F.col("t")).alias("m"),
                                         is_valid_date_text(F.col("t")).alias("ok")).collect()]
    expected = [(month_of(t), month_of(t) is not None and 1 <= month_of(t) % 100 <= 12) for t in texts]
    assert got == expected


def test_grid_size_and_sums(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "sf0.001"))
    store = Store(spark, tempfile.mkdtemp(prefix="marketgrid-props-"))
    counts = catalog._counts(reg, store, catalog.QUARTER)
    n_districts, n_categories = reg.districts.count(), reg.categories.count()
    grid = panel.densify_category_quarter(counts, reg.districts, reg.categories, catalog.QUARTER,
                                          with_district_count=True)
    assert grid.count() == n_districts * n_categories * 3

    shares = balance.category_share(grid)
    sums = (shares.groupBy("ym", "district_code")
            .agg(F.sum("share").alias("s"), F.sum(F.when(F.col("share") > 0, 1).otherwise(0)).alias("n"))
            .where("n > 0").collect())
    assert sums and all(abs(float(r.s) - 10000) <= 0.01 * n_categories for r in sums)

    inputs = panel.merge_activity_inputs(panel.district_totals(counts),
                                         catalog._residents(reg, catalog.QUARTER),
                                         catalog._wages(reg, catalog.QUARTER))
    deviation = panel.deviation_from_mean(inputs, reg.districts, catalog.QUARTER)
    for r in deviation.groupBy("ym").agg(F.sum("deviation").alias("s"), F.max("ratio").alias("m")).collect():
        assert abs(r.s) <= 1e-6 * max(1.0, r.m) * n_districts
