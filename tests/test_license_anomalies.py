"""Licence status anomalies on a hand-built licence register with odd rows."""

from __future__ import annotations

import datetime as dt

from civiclens.plans.extended import license_status_anomalies
from civiclens.sources.schemas import RAW_SCHEMAS

D = dt.date

# Made-up licences: names, communities and dates are invented for the test.
LICENCES = [
    # in force in 2016 though it expired in 2015, and expires before first issue
    (1, "A", "Hillside", "Liquor Store", "Licensed", 2016, D(2016, 1, 5), D(2015, 1, 1)),
    # status in other case and with blanks still counts as in force
    (2, "B", "HILLSIDE ", "Bakery", " renewal licensed ", 2016, D(2010, 1, 1), D(2014, 6, 1)),
    # expires in its status year: not late
    (3, "C", "hillside", "Bakery", "Licensed", 2016, D(2010, 1, 1), D(2016, 12, 31)),
    # closed after expiry is not an anomaly of status
    (4, "D", "Hillside", "Bakery", "Closed", 2016, D(2010, 1, 1), D(2012, 1, 1)),
    # no expiry date
    (5, "E", "Hillside", "Bakery", "Licensed", 2016, D(2010, 1, 1), None),
    # NULL status year and NULL community are groups of their own
    (6, "F", "Hillside", "Bakery", "Licensed", None, D(2010, 1, 1), D(2011, 1, 1)),
    (7, "G", None, "Bakery", "Licensed", 2017, D(2010, 1, 1), D(2011, 1, 1)),
]


def test_counts_per_community_and_status_year(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(LICENCES, RAW_SCHEMAS["business_licenses"]).write.parquet(f"{root}/business_licenses.parquet")
    got = {tuple(r) for r in license_status_anomalies(spark, root).collect()}
    assert got == {
        ("HILLSIDE", 2016, 5, 2, 1, 1),
        ("HILLSIDE", None, 1, 0, 0, 0),
        (None, 2017, 1, 1, 0, 0),
    }
