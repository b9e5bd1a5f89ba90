"""The lagged broken-windows fit on hand-built crime rows and requests with gaps and repeats."""

from __future__ import annotations

import datetime as dt
import math

from civiclens.plans.extended import disorder_leads_crime
from civiclens.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def _ts(year: int, month: int = 6) -> dt.datetime:
    return dt.datetime(year, month, 1, 12, tzinfo=UTC)


# Made-up communities and counts for the test.  Hillside has no crime rows in
# 2015, so only 2013 has both neighbours; Lakeview covers 2012-2014.
CRIME_COUNTS = {("Hillside", 2012): 10, ("Hillside", 2013): 12, ("Hillside", 2014): 20, ("Hillside", 2016): 5,
                ("lakeview ", 2012): 3, ("Lakeview", 2013): 4, ("LAKEVIEW", 2014): 1}
DISORDER = {("Hillside", 2012): 1, ("Hillside", 2013): 3, ("Hillside", 2014): 4, ("Hillside", 2015): 2,
            ("Hillside", 2016): 2, ("Lakeview", 2012): 2, ("Lakeview", 2013): 2, ("Lakeview", 2014): 5}


def _crime_rows():
    rows, sid = [], 1
    for (community, year), count in CRIME_COUNTS.items():
        rows.append((sid, "NORTH", community, "Crime", "Theft", count, None, year, 3, _ts(year, 4)))
        sid += 1
    rows.append(rows[0])  # a republished copy of the first row counts once
    rows.append((sid, "NORTH", "Hillside", "Disorder", "Noise", 100, None, 2013, 3, _ts(2013, 4)))
    return rows


def _request_rows():
    rows, rid = [], 1
    for (community, year), n in DISORDER.items():
        for _ in range(n):
            rows.append((rid, _ts(year), _ts(year), None, "Open", "Phone", "Bylaw - Noise Complaint", "Bylaw",
                         "North", community, year, None, None, None))
            rid += 1
    # a request that was first filed as disorder and later re-filed under another service
    rows.append((rid, _ts(2013), _ts(2013), None, "Open", "App", "Bylaw - Noise Complaint", "Bylaw", "North",
                 "Lakeview", 2013, None, None, None))
    rows.append((rid, _ts(2013), _ts(2013, 9), None, "Open", "App", "Roads - Pothole", "Roads", "North",
                 "Lakeview", 2013, None, None, None))
    return rows


def test_pairs_need_both_neighbouring_years(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(_crime_rows(), RAW_SCHEMAS["crime_stats"]).write.parquet(f"{root}/crime_stats.parquet")
    spark.createDataFrame(_request_rows(), RAW_SCHEMAS["service_requests"]).write.parquet(
        f"{root}/service_requests.parquet"
    )
    row = disorder_leads_crime(spark, root).collect()[0]
    # pairs (x, y): Hillside 2013 -> (3 - 1, 20 - 12) = (2, 8); Lakeview 2013 -> (2 - 2, 1 - 4) = (0, -3)
    assert row.n == 2
    assert math.isclose(row.slope, 5.5) and math.isclose(row.intercept, -3.0)
    assert math.isclose(row.correlation, 1.0)
