"""Pooled category rates per income band on a hand-built catalogue with odd rows."""

from __future__ import annotations

import datetime as dt
import math

from civiclens.plans.extended import category_rate_by_income_band
from civiclens.sources.schemas import RAW_SCHEMAS

D = dt.date
UTC = dt.timezone.utc
T16 = dt.datetime(2016, 5, 1, tzinfo=UTC)

# Made-up communities: two low-income ones (one with no theft), one on a band
# bound (no band), and one without a 2016 population row.
CENSUS = [
    (1, "Northgate", "NORTH", 2016, 100, 60000, 50000, 80, 30.0, 40.0, 30.0),
    (2, "Eastfield ", "EAST", 2016, 100, 60000, 60000, 80, 30.0, 40.0, 30.0),
    (3, "Boundary", "WEST", 2016, 100, 90000, 84705, 80, 30.0, 40.0, 30.0),
    (4, "Nopop", "WEST", 2016, 100, 60000, 40000, 80, 30.0, 40.0, 30.0),
]
POPULATION = [
    (10, "Northgate", D(2016, 4, 1), 1000, 400),
    (11, "EASTFIELD", D(2016, 4, 1), 3000, 900),
    (12, "Boundary", D(2016, 4, 1), 2000, 700),
    (13, "Nopop", D(2015, 4, 1), 500, 100),
]
CRIME = [
    (1, "NORTH", "northgate", "Crime", "Theft", 10, None, 2016, 1, T16),
    (1, "NORTH", "northgate", "Crime", "Theft", 10, None, 2016, 1, T16),  # republished copy
    (2, "NORTH", "Northgate", "Crime", "Assault", 4, None, 2016, 2, T16),
    (3, "EAST", "Eastfield", "Crime", "Assault", 6, None, 2016, 2, T16),
    (4, "EAST", "Eastfield", "Crime", "Assault", 9, None, 2015, 2, T16),  # other year
    (5, "WEST", "Boundary", "Crime", "Theft", 2, None, 2016, 3, T16),
    (6, "WEST", "Nopop", "Crime", "Theft", 50, None, 2016, 3, T16),
]


def test_band_population_counts_communities_without_the_category(spark, tmp_path):
    root = str(tmp_path)
    for name, rows in [("community_census", CENSUS), ("population_history", POPULATION), ("crime_stats", CRIME)]:
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    got = {(r.income_band, r.category): r for r in category_rate_by_income_band(spark, root).collect()}
    assert set(got) == {("low", "Theft"), ("low", "Assault"), (None, "Theft")}
    theft, assault = got[("low", "Theft")], got[("low", "Assault")]
    assert (theft.communities, theft.population, theft.incident_count) == (2, 4000, 10)
    assert math.isclose(theft.pooled_rate, 10 * 100000 / 4000)
    assert (assault.incident_count, assault.population) == (10, 4000)
    assert math.isclose(theft.share_pct, 50.0) and math.isclose(assault.share_pct, 50.0)
    unbanded = got[(None, "Theft")]
    assert (unbanded.communities, unbanded.population, unbanded.incident_count, unbanded.share_pct) == (1, 2000, 2, 100.0)
