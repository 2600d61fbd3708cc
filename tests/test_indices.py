"""The six indices on a four-district worked example, values computed by hand."""

import pytest

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.operators import registers
from marketgrid.plans import indices

DISTRICTS = {"A": "11110", "B": "11140", "C": "11170", "D": "11200"}
AREAS = {"A": 23.91, "B": 9.96, "C": 0.9, "D": 50.0}
CATEGORIES = [("외식업", "일반음식점", "한식"), ("외식업", "일반음식점", "중식"), ("외식업", "휴게음식점", "커피숍")]
# Establishments per category; a zero means the count mart has no row.
COUNTS = {
    "A": {202001: (4, 4, 0), 202101: (10, 5, 2), 202102: (10, 6, 2), 202103: (11, 6, 2)},
    "B": {202001: (0, 0, 0), 202101: (1, 1, 1), 202102: (2, 1, 1), 202103: (2, 1, 0)},
    "C": {202001: (1, 1, 1), 202101: (6, 0, 1), 202102: (6, 0, 1), 202103: (5, 1, 1)},
    "D": {202001: (2, 0, 0), 202101: (0, 0, 0), 202102: (0, 0, 0), 202103: (0, 0, 0)},
}
BASELINES = {"TB_TS_RBDI": 0.4, "TB_TS_RBBPI": 2000.0, "TB_TS_PPI": 100000.0, "TB_TS_RBAI": 200.0,
             "TB_TS_RBCRI": 2.0, "TB_TS_RBBI": 1000.0}
PERIOD = Period(202101, 202103)
JAN = 202101


@pytest.fixture(scope="module")
def inputs(spark):
    districts = spark.createDataFrame([("11", code, "Seoul", name) for name, code in DISTRICTS.items()],
                                      schemas.DISTRICT_CODES)
    counts = spark.createDataFrame(
        [(ym, *CATEGORIES[i], DISTRICTS[d], n)
         for d, months in COUNTS.items() for ym, per_cat in months.items() for i, n in enumerate(per_cat) if n],
        schemas.COUNT_MART)
    residents = spark.createDataFrame([(JAN, DISTRICTS["A"], 1000), (JAN, DISTRICTS["B"], 500),
                                       (JAN, DISTRICTS["C"], 2000)], schemas.RESIDENT_MART)
    pension = spark.createDataFrame(
        [(1, JAN, "1", "11", "110", 1800, 10, "made-up workplace", "000000"),
         (2, JAN, "1", "11", "110", 36000, 100, "made-up workplace", "000000"),
         (3, JAN, "1", "11", "140", 900, 0, "made-up workplace", "000000"),
         (4, JAN, "1", "11", "170", 360, 4, "made-up workplace", "000000")], schemas.PENSION_WORKPLACES)
    potential = spark.createDataFrame([(JAN, DISTRICTS["A"], 12.5), (JAN, DISTRICTS["B"], None)],
                                      schemas.POTENTIAL_INDEX)
    return {
        "districts": districts,
        "categories": spark.createDataFrame(CATEGORIES, schemas.SERVICE_CATEGORIES),
        "areas": spark.createDataFrame([(DISTRICTS[d], a) for d, a in AREAS.items()], schemas.DISTRICT_AREAS),
        "baselines": spark.createDataFrame(list(BASELINES.items()), schemas.INDEX_BASELINES),
        "counts": counts,
        "residents": residents,
        "wages": registers.wage_mart(pension, PERIOD),
        "potential": registers.potential_population(potential, PERIOD),
    }


def _by_district(df, value, month=JAN, extra=None):
    rows = df.where(df.BASE_YM == month).collect()
    code_to_name = {c: n for n, c in DISTRICTS.items()}
    out = {}
    for r in rows:
        if extra is None or extra(r):
            out[code_to_name[r.SGGU_CODE]] = r[value]
    return out


def test_density(inputs):
    df = indices.density_index(inputs["counts"], inputs["districts"], inputs["categories"], inputs["areas"],
                               inputs["baselines"], PERIOD)
    first = _by_district(df, "RBIZ_TOID_DST_IDEX", extra=lambda r: r.RBIZ_TOID_SMCS_NM == "한식")
    assert first == {"A": 0.4347826087, "B": 0.1111111111, "C": 0.0, "D": 0.0}
    scaled = _by_district(df, "RBIZ_TOID_DST_STDZ_IDEX", extra=lambda r: r.RBIZ_TOID_SMCS_NM == "한식")
    assert scaled == {"A": 108.7, "B": 27.78, "C": 0.0, "D": 0.0}
    assert df.count() == 4 * 3 * 3


def test_catchment(inputs):
    df = indices.catchment_index(inputs["wages"], inputs["residents"], inputs["potential"], inputs["districts"],
                                 inputs["baselines"], PERIOD)
    assert _by_district(df, "RBIZ_TOID_BHD_PUL_IDEX") == {"A": 1122.5, "B": 500.0, "C": 2004.0, "D": 0.0}


def test_purchasing_power(inputs):
    df = indices.purchasing_power_index(inputs["wages"], inputs["districts"], inputs["baselines"], PERIOD)
    got = _by_district(df, "PTT_PURCP_IDEX")
    assert got == pytest.approx({"A": 3000.0, "B": 0.0, "C": 1000.0, "D": 0.0})


def test_activity(inputs):
    df = indices.activity_index(inputs["counts"], inputs["residents"], inputs["wages"], inputs["districts"],
                                inputs["baselines"], PERIOD)
    assert _by_district(df, "RBIZ_TOID_ACVT_IDEX") == pytest.approx(
        {"A": -47.625, "B": 15.7083333333, "C": 141.2083333333, "D": -109.2916666667})
    assert _by_district(df, "RBIZ_TOID_ACVT_STDZ_IDEX") == {"A": -23.81, "B": 7.85, "C": 70.6, "D": -54.65}


@pytest.mark.parametrize("measure,expected", [
    (indices.CATEGORIES, {"A": 0.5, "B": 3.0, "C": -0.3333333333, "D": 0.0}),
    (indices.ESTABLISHMENTS, {"A": 1.125, "B": 3.0, "C": 1.3333333333, "D": 0.0}),
])
def test_change(inputs, measure, expected):
    df = indices.change_index(inputs["counts"], inputs["districts"], inputs["baselines"], PERIOD, measure)
    assert _by_district(df, "RBIZ_TOID_CHG_RT_IDEX") == pytest.approx(expected)


def test_balance_with_an_empty_district(inputs):
    df = indices.balance_index(inputs["counts"], inputs["districts"], inputs["categories"], inputs["baselines"],
                               PERIOD)
    expected = {"A": 1293799.16, "B": 895103.07, "C": 396375.86, "D": -1296417.74}
    for month in PERIOD.months():
        got = {k: float(v) for k, v in _by_district(df, "RBIZ_TOID_BALN_IDEX", month).items()}
        assert got == expected
    assert {r.BASE_QU_CODE for r in df.collect()} == {1}


def test_balance_without_the_empty_district(inputs):
    districts = inputs["districts"].where("district_code <> '11200'")
    df = indices.balance_index(inputs["counts"], districts, inputs["categories"], inputs["baselines"], PERIOD)
    got = {k: float(v) for k, v in _by_district(df, "RBIZ_TOID_BALN_IDEX").items()}
    assert got == {"A": -2.86, "B": -0.95, "C": -0.36}


def test_scaling_refuses_zero_baseline(spark, inputs):
    zero = spark.createDataFrame([("TB_TS_RBAI", 0.0)], schemas.INDEX_BASELINES)
    df = indices.activity_index(inputs["counts"], inputs["residents"], inputs["wages"], inputs["districts"],
                                zero, PERIOD)
    assert {r.RBIZ_TOID_ACVT_STDZ_IDEX for r in df.collect()} == {None}
    two = spark.createDataFrame([("TB_TS_RBAI", 200.0), ("TB_TS_RBAI", 200.0)], schemas.INDEX_BASELINES)
    doubled = indices.activity_index(inputs["counts"], inputs["residents"], inputs["wages"], inputs["districts"],
                                     two, PERIOD)
    assert doubled.count() == 2 * 4 * 3
