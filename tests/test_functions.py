"""Boundary cases of the column functions."""

from pyspark.sql import functions as F

from geomarts.functions import cell_label, event_date, grid_index, parse_coordinate, percent, surrogate_key
from geomarts.functions.dates import date_class
from geomarts.operators.reports import risk_level


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_unusable_coordinates_are_null(spark):
    for text in ["", "None", "nan", "inf", "-Infinity", "1.0d", "0x1p3", "1e7", "-12345678", None, "47,5"]:
        assert _one(spark, parse_coordinate, text) is None, text


def test_coordinate_forms(spark):
    assert _one(spark, parse_coordinate, " 47.750 ") == 47.75
    assert _one(spark, parse_coordinate, "95") == 95.0
    assert _one(spark, parse_coordinate, "\t-0.0\n") == 0.0
    assert str(_one(spark, parse_coordinate, "-0.0")) == "0.0"
    assert _one(spark, parse_coordinate, "1e2") == 100.0


def test_grid_labels(spark):
    df = spark.createDataFrame([(47.75, -120.74), (10.05, 20.05), (0.6, -0.05), (0.0, 0.0)], "lat double, lon double")
    labels = [r[0] for r in df.select(cell_label(grid_index("lat"), grid_index("lon"))).collect()]
    assert labels == ["47.6:-120.80000000000001", "10:20", "0.4:-0.2", "0:0"]


def test_dates(spark):
    valid = ["1000-01-01", "2100-12-31", "2000-02-29"]
    invalid = ["0999-12-31", "0000-01-01", "2020", "2020-1-5", "1900-02-29", "2000-01-02\n", " 2000-01-02", "2001-02-30", "2101-01-01"]
    for d in valid:
        assert _one(spark, event_date, d) is not None, d
    for d in invalid:
        assert _one(spark, event_date, d) is None, d
    assert _one(spark, lambda c: F.dayofweek(event_date(c)) - 1, "2000-01-02") == 0


def test_date_classes(spark):
    cases = {
        None: "null", "": "empty", "2000-01-02": "date", "2001-02-30": "bad_date", "0860-05-19": "bad_date",
        "2003-07-04T21:00:00": "datetime", "2003-07-04 21:00": "datetime", "2020": "year", "2000-01-02\n": "other",
        "1/5/2020": "other",
    }
    for text, cls in cases.items():
        assert _one(spark, date_class, text) == cls, text


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 0), (1, 3), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [14.38, -14.38, None, 33.33, 66.67]


def test_keys_distinguish_null_and_boundaries(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a-b", "c"), ("a", "b-c")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4


def test_risk_bands(spark):
    df = spark.createDataFrame([(20.0,), (20.01,), (50.0,), (50.01,)], "r double")
    assert [r[0] for r in df.select(risk_level("r")).collect()] == [
        "Low Risk (<20%)", "Medium Risk (20-50%)", "Medium Risk (20-50%)", "High Risk (>50%)"
    ]
