"""Temperature readings grouped by year and month.

The group key joins year and month exactly as stored, without padding, so
month ``3`` and month ``03`` are different keys. Null temperatures are left
out of per-month results; sentinel values such as 9999 are ordinary numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.parse import year_month_key as year_month
from keyloom.operators import aggregates as agg
from keyloom.operators.ordering import secondary_sort
from keyloom.operators.shifts import level_shifts
from keyloom.sources.columnar import scan_parquet, sink_parquet
from keyloom.sources.tables import read_table
from keyloom.sources.text import sink_delimited_text
from keyloom.sources.workspace import materialize, new_folder


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def with_year_month(readings: DataFrame, sep: str = "") -> DataFrame:
    """Readings with their ``year_month`` group key added."""
    return readings.withColumn("year_month", year_month("year", "month", sep))


def sorted_temperatures(readings: DataFrame) -> DataFrame:
    """Per year-month key: all its temperatures ascending, as comma-separated text.

    Temperatures come from a small domain; rows are counted per
    ``(key, temperature)`` first, so only the distinct values are shuffled.
    """
    keyed = with_year_month(readings).select("year_month", "temperature")
    return agg.sorted_values_by_key(keyed, "year_month", "temperature", "temperatures")


def temperature_extremes(readings: DataFrame) -> DataFrame:
    """Lowest and highest temperature and number of readings per year-month key."""
    keyed = with_year_month(readings).where(F.col("temperature").isNotNull())
    return keyed.groupBy("year_month").agg(
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count(F.lit(1)).alias("n"),
    )


def year_month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its year-month key."""
    return with_year_month(_readings(spark, folder))


YEAR_MONTH_KEY_SQL = """
SELECT station, year, month, day, temperature, year || month AS year_month FROM readings
"""


def monthly_sorted_temperatures(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Secondary-sort job: each month's temperatures ascending, written as ``key<TAB>list`` lines.

    The result is materialized once in the shared folder, written as text, and returned.
    """
    result = materialize(sorted_temperatures(_readings(spark, folder)), "monthly_sorted_temperatures")
    sink_delimited_text(result, out or new_folder(spark, "monthly_sorted_temperatures"), mode=mode)
    return result


MONTHLY_SORTED_TEMPERATURES_SQL = """
SELECT year || month AS year_month,
       string_agg(CAST(temperature AS VARCHAR), ',' ORDER BY temperature) AS temperatures
FROM readings WHERE temperature IS NOT NULL GROUP BY year || month
"""


def monthly_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and count of readings per year-month key."""
    return temperature_extremes(_readings(spark, folder))


MONTHLY_TEMPERATURE_EXTREMES_SQL = """
SELECT year || month AS year_month, min(temperature) AS min_temp, max(temperature) AS max_temp,
       count(*) AS n
FROM readings WHERE temperature IS NOT NULL GROUP BY year || month
"""


def readings_secondary_sort(
    spark: SparkSession, folder: str, partitions: int = 3, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Readings partitioned by ``year-month`` and sorted inside each partition, written one file per partition.

    Within a partition rows run by year-month descending, then temperature
    descending with nulls last. The written files are read back, carrying
    each row's partition index and position.
    """
    if not isinstance(partitions, int) or partitions < 1:
        raise ValueError(f"partitions must be a positive integer, got {partitions!r}")
    keyed = with_year_month(_readings(spark, folder), "-").select("year_month", "temperature")
    order = [F.col("year_month").desc(), F.col("temperature").desc_nulls_last()]
    placed = secondary_sort(keyed, ["year_month"], order, partitions)
    out = out or new_folder(spark, "readings_secondary_sort")
    sink_parquet(placed, out, mode)
    return scan_parquet(spark, out, "year_month string, temperature int, part int, pos bigint")


def approx_monthly_median_temperature(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median temperature per year-month key.

    ``percentile_approx`` keeps a bounded-size quantile sketch per key that is
    merged across tasks; its rank error is at most ``n / accuracy``.
    """
    keyed = with_year_month(_readings(spark, folder)).where(F.col("temperature").isNotNull())
    return keyed.groupBy("year_month").agg(
        F.percentile_approx("temperature", 0.5, accuracy).cast("int").alias("median_est")
    )


def dated_readings(readings: DataFrame) -> DataFrame:
    """``(station, year, month, temperature)`` with numbers for year and month.

    Failed readings (null, 9999, -9999) and rows without a proper year and month are left out.
    """
    proper = F.col("year").rlike("^[0-9]{4}\\z") & F.col("month").rlike("^(0?[1-9]|1[0-2])\\z")
    valid = readings.where(proper & F.col("temperature").isNotNull() & ~F.col("temperature").isin(9999, -9999))
    return valid.select("station", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "temperature")


def monthly_curve(readings: DataFrame, period: int = 3) -> DataFrame:
    """Each station's monthly mean temperature and the mean of up to ``period`` months ending there.

    Months go by calendar, so ``3`` and ``03`` are one month. Failed readings (null,
    9999, -9999) and rows without a proper year and month are left out; months
    without readings are skipped.
    """
    if not isinstance(period, int) or period < 1:
        raise ValueError(f"period must be a positive integer, got {period!r}")
    months = dated_readings(readings).groupBy("station", "year", "month")
    means = months.agg(F.avg("temperature").alias("mean_temp"))
    recent = Window.partitionBy("station").orderBy("year", "month").rowsBetween(1 - period, 0)
    return means.withColumn("moving_avg", F.avg("mean_temp").over(recent))


def monthly_temperature_moving_average(spark: SparkSession, folder: str, period: int = 3) -> DataFrame:
    """Each station's temperature curve, smoothed over ``period`` months."""
    return monthly_curve(_readings(spark, folder), period)


MONTHLY_TEMPERATURE_MOVING_AVERAGE_SQL = """
WITH means AS (
  SELECT station, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, avg(temperature) AS mean_temp
  FROM readings
  WHERE regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '0?[1-9]|1[0-2]')
    AND temperature NOT IN (9999, -9999)
  GROUP BY 1, 2, 3)
SELECT *, avg(mean_temp) OVER (PARTITION BY station ORDER BY year, month ROWS 2 PRECEDING) AS moving_avg FROM means
"""


def station_temperature_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each station's temperature level stayed the same, with the seasons taken out."""
    return level_shifts(dated_readings(_readings(spark, folder)), "station", "temperature")
