"""Headings in force against a day-by-day version."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sheetwright.plans.headings import headings_by_period

SCHEMA = "RowId long, HTSNum string, Chapter99 string, CountryofOrigin string, StartEffDate timestamp_ntz, EndEffDate timestamp_ntz"
DAY = dt.timedelta(days=1)


def test_against_single_days(spark):
    draw = random.Random(1)
    start = dt.datetime(2026, 2, 20)
    rows = []
    for i in range(400):
        first = start + dt.timedelta(days=draw.randrange(30), hours=draw.randrange(24))
        last = first + dt.timedelta(days=draw.randrange(-2, 9), hours=draw.randrange(24))
        rows.append((i, draw.choice(["1", " 1 ", "2.0", "", None]), draw.choice(["a", "B", "é", " a", None]), draw.choice(["TW", "tw", " "]), first, last))
    rows.append((900, "open", "a", "TW", dt.datetime(9999, 12, 30), dt.datetime(9999, 12, 31, 23, 59, 59)))
    days = {}
    for _, hts, heading, country, first, last in rows:
        hts, heading, country = ((v or "").strip() for v in (hts, heading, country))
        day = first.date()
        while hts and heading and country and day <= last.date():
            days.setdefault((hts, country), {}).setdefault(day, set()).add(heading)
            if day == dt.date.max:
                break
            day += DAY
    want = []
    for (hts, country), found in days.items():
        for day in sorted(found):
            if want and want[-1][:2] == [hts, country] and want[-1][3] + DAY == day and want[-1][4] == sorted(found[day]):
                want[-1][3] = day
            else:
                want.append([hts, country, day, day, sorted(found[day])])
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(list, headings_by_period(table).collect())) == sorted(want)
    assert headings_by_period(table.filter(F.lit(False))).count() == 0
