"""Multiset comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import defaultdict

import duckdb

REGISTER_TABLES = ["licence_versions", "pension_workplaces", "resident_register", "potential_index",
                   "service_categories", "district_codes", "district_areas", "index_baselines", "gazetteer",
                   "address_cache", "lookup_hits", "search_responses"]


def _split(row) -> tuple[tuple, tuple]:
    """A row's exact values, and its numbers with fractions, which are compared with a tolerance."""
    exact, numbers = [], []
    for v in row:
        if isinstance(v, decimal.Decimal):
            v = float(v)
        if isinstance(v, float) and not math.isnan(v):
            numbers.append(v)
            v = "number"
        elif isinstance(v, float):
            v = "nan"
        elif isinstance(v, datetime.datetime):
            v = v.replace(tzinfo=None)
        exact.append(v)
    return tuple(exact), tuple(numbers)


def unmatched(rows, expected, places: int = 6) -> tuple[list[tuple], list[tuple]]:
    """Rows on either side that have no partner: equal, but for numbers up to 10 ** -places apart."""
    sides = []
    for side in (rows, expected):
        groups = defaultdict(list)
        for row in side:
            exact, numbers = _split(row)
            groups[exact].append(numbers)
        sides.append({exact: sorted(numbers, key=lambda values: [round(v, places - 1) for v in values])
                      for exact, numbers in groups.items()})
    only: tuple[list, list] = [], []
    for exact in sides[0].keys() | sides[1].keys():
        left = list(sides[1].get(exact, []))
        for numbers in sides[0].get(exact, []):
            partner = next((i for i, other in enumerate(left) if all(
                math.isclose(a, b, rel_tol=1e-12, abs_tol=10.0 ** -places) for a, b in zip(numbers, other, strict=True))), None)
            if partner is None:
                only[0].append((exact, numbers))
            else:
                del left[partner]
        only[1].extend((exact, numbers) for numbers in left)
    return only


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in REGISTER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, folder: str, sql: str, places: int = 6) -> str:
    """Empty when the Spark rows equal the SQL rows as multisets; else a short report."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.select(*spark_df.columns).collect()]
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    only_spark, only_sql = unmatched(got, expected, places)
    if not only_spark and not only_sql:
        return ""
    return (f"{len(got)} spark rows vs {len(expected)} sql rows; "
            f"only in spark {only_spark[:5]}; only in sql {only_sql[:5]}")
