"""Which Chapter 99 headings apply to a tariff code and country of origin, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.functions.text import blank_to_null
from sheetwright.sources.tables import load


def _merged(periods: Column) -> Column:
    """Adjoining periods with equal headings as one."""
    def add(done: Column, p: Column) -> Column:
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (F.date_add(F.try_element_at(done, F.lit(-1))["to_day"], 1) == p["from_day"]) & (
            F.try_element_at(done, F.lit(-1))["headings"] == p["headings"])
        longer = F.struct(last["from_day"].alias("from_day"), p["to_day"].alias("to_day"), p["headings"].alias("headings"))
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(p)))

    return F.aggregate(periods, F.array().cast("array<struct<from_day:date,to_day:date,headings:array<string>>>"), add)


def headings_by_period(target: DataFrame) -> DataFrame:
    """``(HTSNum, CountryofOrigin, from_day, to_day, headings)``: longest runs of days with the same headings.

    A target row is in force from the day of its start date to that of its end date, both included.
    Repeated periods are reduced to one first, so a code and country has at most as many as there are
    headings and pairs of days, however many rows it has.
    """
    spans = target.select(
        *[blank_to_null(F.col(c)).alias(c) for c in ("HTSNum", "CountryofOrigin", "Chapter99")],
        F.col("StartEffDate").cast("date").alias("first"), F.col("EndEffDate").cast("date").alias("last"),
    ).dropna().filter("first <= last").distinct()
    codes = spans.groupBy("HTSNum", "CountryofOrigin").agg(F.collect_list(F.struct("first", "last", "Chapter99")).alias("spans"))
    edges = F.array_sort(F.array_distinct(F.concat("spans.first", F.transform("spans.last", lambda d: F.date_add(d, 1)))))
    codes = codes.withColumn("edges", edges)

    def period(day: Column, i: Column) -> Column:
        there = F.filter("spans", lambda s: (s["first"] <= day) & (s["last"] >= day))
        return F.struct(day.alias("from_day"), F.date_sub(F.get("edges", i + 1), 1).alias("to_day"),
                        F.array_sort(F.array_distinct(F.transform(there, lambda s: s["Chapter99"]))).alias("headings"))

    periods = F.filter(F.transform(F.slice("edges", 1, F.size("edges") - 1), period), lambda p: F.size(p["headings"]) > 0)
    return codes.withColumn("periods", periods).select("HTSNum", "CountryofOrigin", F.inline(_merged(F.col("periods"))))


def headings_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every tariff code and country of origin, the headings that apply and on which days."""
    return headings_by_period(load(spark, data_dir, "hts_additional"))
