"""Declared schemas of every register, dimension and stored table.

Readers apply these at the boundary so that column types never depend on what
a file or database happens to hold.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

LICENCE_VERSIONS = _struct(
    ("licence_no", S), ("authority_code", S), ("service_id", S),
    ("updated_at", TS), ("registered_at", TS),
    ("cat_mid", S), ("cat_minor", S), ("status", S), ("biz_name", S),
    ("road_addr", S), ("lot_addr", S),
    ("permit", S), ("cancel", S), ("closed", S), ("susp_start", S), ("susp_end", S), ("reopen", S),
    ("floor_area", D),
)

PENSION_WORKPLACES = _struct(
    ("row_id", L), ("ym", I), ("status", S), ("province_code", S), ("local_code", S),
    ("amount", L), ("members", L), ("workplace_name", S), ("biz_reg_no", S),
)

RESIDENT_REGISTER = _struct(("ym", I), ("admin_code", S), ("subdistrict_name", S), ("residents", L))

POTENTIAL_INDEX = _struct(("ym", I), ("area_code", S), ("potential", D))

SERVICE_CATEGORIES = _struct(("cat_major", S), ("cat_mid", S), ("cat_minor", S))

DISTRICT_CODES = _struct(("province_code", S), ("district_code", S), ("province_name", S),
                         ("district_name", S))

DISTRICT_AREAS = _struct(("district_code", S), ("area", D))

INDEX_BASELINES = _struct(("index_name", S), ("baseline", D))

GAZETTEER = _struct(("prefix", S), ("district_code", S))

ADDRESS_CACHE = _struct(("addr", S), ("district_code", S))

LOOKUP_HITS = _struct(("addr", S), ("alert", S), ("page_total", I), ("position", I), ("district_code", S))

SEARCH_RESPONSES = _struct(("search_text", S), ("attempt", I), ("status", I), ("retry_after", I), ("body", S))

REGISTERS = {
    "licence_versions": LICENCE_VERSIONS,
    "pension_workplaces": PENSION_WORKPLACES,
    "resident_register": RESIDENT_REGISTER,
    "potential_index": POTENTIAL_INDEX,
    "service_categories": SERVICE_CATEGORIES,
    "district_codes": DISTRICT_CODES,
    "district_areas": DISTRICT_AREAS,
    "index_baselines": INDEX_BASELINES,
    "gazetteer": GAZETTEER,
    "address_cache": ADDRESS_CACHE,
    "lookup_hits": LOOKUP_HITS,
    "search_responses": SEARCH_RESPONSES,
}

# Stored marts.
COUNT_MART = _struct(("ym", I), ("cat_major", S), ("cat_mid", S), ("cat_minor", S),
                     ("district_code", S), ("establishments", L))
RESIDENT_MART = _struct(("ym", I), ("district_code", S), ("residents", L))
WAGE_MART = _struct(("ym", I), ("district_code", S), ("mean_salary", D), ("workers", L))
DETAIL_MART = _struct(("cat_major", S), ("cat_mid", S), ("cat_minor", S), ("licence_no", S), ("authority_code", S),
                      ("service_id", S), ("district_code", S), ("ym", I))

# Register values and rows that the jobs cannot use.
QUARANTINE = {
    "licence_dates": _struct(("licence_no", S), ("authority_code", S), ("service_id", S), ("column", S), ("value", S)),
    "pension_rows": _struct(("row_id", L), ("reason", S)),
}

_GEO = (("BASE_YM", I), ("CTNP_CODE", S), ("SGGU_CODE", S), ("CTNP_NM", S), ("SGGU_NM", S))

# Published result tables, keyed by the table name that also keys the baseline.
SCORE_TABLES = {
    "TB_TS_RBDI": _struct(*_GEO, ("RBIZ_TOID_LGLS_NM", S), ("RBIZ_TOID_MDCL_NM", S),
                          ("RBIZ_TOID_SMCS_NM", S), ("RBIZ_TOID_DST_IDEX", D),
                          ("RBIZ_TOID_DST_STDZ_IDEX", D)),
    "TB_TS_RBBPI": _struct(*_GEO, ("RBIZ_TOID_BHD_PUL_IDEX", D), ("RBIZ_TOID_BHD_PUL_STDZ_IDEX", D)),
    "TB_TS_PPI": _struct(*_GEO, ("PTT_PURCP_IDEX", D), ("PTT_PURCP_STDZ_IDEX", D)),
    "TB_TS_RBAI": _struct(*_GEO, ("RBIZ_TOID_ACVT_IDEX", D), ("RBIZ_TOID_ACVT_STDZ_IDEX", D)),
    "TB_TS_RBCRI": _struct(*_GEO, ("RBIZ_TOID_CHG_RT_IDEX", D), ("RBIZ_TOID_CHG_RT_STDZ_IDEX", D)),
    "TB_TS_RBBI": _struct(("BASE_YM", I), ("BASE_QU_CODE", I), ("CTNP_CODE", S), ("SGGU_CODE", S),
                          ("CTNP_NM", S), ("SGGU_NM", S), ("RBIZ_TOID_BALN_IDEX", DecimalType(10, 2)),
                          ("RBIZ_TOID_BALN_STDZ_IDEX", D)),
}
