"""Approximate distinct licences: exact for small groups, within 10% for large ones."""

import os

from pyspark.sql import functions as F

from marketgrid.operators.approx import active_licences_approx
from marketgrid.catalog import establishment_month_detail


def test_against_exact_counts(spark, data_root):
    detail = establishment_month_detail(spark, os.path.join(data_root, "sf0.01"))
    exact = detail.groupBy("ym", "district_code").agg(
        F.count_distinct("licence_no", "authority_code", "service_id").alias("exact"))
    joined = active_licences_approx(detail).join(exact, ["ym", "district_code"], "full").collect()
    assert joined
    for r in joined:
        if r.exact <= 20:
            assert r.approx_licences == r.exact
        else:
            assert abs(r.approx_licences - r.exact) <= 0.1 * r.exact


def test_large_group_and_repeats(spark):
    # Made-up licence keys: 5000 distinct keys, each repeated under two categories.
    rows = [("G", "M", c, f"L{i}", "3000000", "S", "11110", 202001) for i in range(5000) for c in ("a", "b")]
    cols = ["cat_major", "cat_mid", "cat_minor", "licence_no", "authority_code", "service_id", "district_code", "ym"]
    detail = spark.createDataFrame(rows, cols)
    (r,) = active_licences_approx(detail).collect()
    assert abs(r.approx_licences - 5000) <= 500
