"""Keyed tables kept current by upsert: buyers by user id, purchases by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators import merge
from keyloom.sources.tables import SCHEMAS, read_table
from keyloom.sources.workspace import new_folder


def merge_buyers(spark: SparkSession, target: str, buyers: DataFrame) -> int:
    """Upsert buyer rows: per user id the greatest ``recorded_at`` wins, ties by greatest location."""
    rows = buyers.select("user_id", "location", "recorded_at")
    return merge.upsert(spark, target, rows, ["user_id"], ["recorded_at", "location"])


def merge_history(spark: SparkSession, target: str, buyers: DataFrame) -> int:
    """Upsert dated buyer rows: per user id and time the greatest location wins, null lowest."""
    rows = buyers.select("user_id", "location", "recorded_at")
    return merge.upsert(spark, target, rows, ["user_id", "recorded_at"], ["location"])


def merge_purchases(spark: SparkSession, target: str, purchases: DataFrame) -> int:
    """Upsert purchases keyed by transaction id; repeated or re-sent transactions collapse to one whole row."""
    rows = purchases.select("transaction_id", "product_id", "user_id", "quantity", "price")
    return merge.upsert(spark, target, rows, ["transaction_id"])


def buyer_latest_location_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All buyers merged into the keyed table at ``target`` (a new one by default); its current rows."""
    target = target or new_folder(spark, "buyers-current")
    merge_buyers(spark, target, read_table(spark, folder, "buyers"))
    return merge.read_keyed_table(spark, target, SCHEMAS["buyers"])


BUYER_LATEST_LOCATION_UPSERT_SQL = """
SELECT user_id, location, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY recorded_at DESC, location DESC NULLS LAST) AS rn
  FROM buyers) WHERE rn = 1
"""


def purchases_dedup_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All purchases merged into the table at ``target``, keyed by transaction id (a new one by default); its current rows."""
    target = target or new_folder(spark, "purchases-by-transaction")
    merge_purchases(spark, target, read_table(spark, folder, "purchases"))
    return merge.read_keyed_table(spark, target, SCHEMAS["purchases"])


def location_stays(rows: DataFrame) -> DataFrame:
    """Stays ``(user_id, location, valid_from, valid_to)`` from ``(user_id, location, recorded_at)``.

    Of a user's rows at one time the greatest location counts (null lowest).
    Neighbouring rows with one location are one stay; the last stay is open.
    """
    at = rows.groupBy("user_id", "recorded_at").agg(F.max(F.struct("location")).alias("at"))
    by_time = Window.partitionBy("user_id").orderBy("recorded_at")
    moved = at.withColumn("before", F.lag("at").over(by_time)).where("before is null or not (at.location <=> before.location)")
    return moved.select("user_id", "at.location", F.col("recorded_at").alias("valid_from"), F.lead("recorded_at").over(by_time).alias("valid_to"))


def buyer_location_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Where each buyer lived and when, after merging all buyers rows into ``target``.

    ``target`` is a keyed table of the distinct dated rows, which later runs add to;
    a late row corrects the stays around it, and a rerun changes nothing. Without
    a ``target`` the history starts anew.
    """
    target = target or new_folder(spark, "buyer-history")
    merge_history(spark, target, read_table(spark, folder, "buyers"))
    return location_stays(merge.read_keyed_table(spark, target, SCHEMAS["buyers"]))


BUYER_LOCATION_HISTORY_SQL = """
WITH dated AS (
  SELECT user_id, recorded_at, max(location) AS location FROM buyers GROUP BY 1, 2),
moved AS (
  SELECT *, lag(location) OVER w AS before, row_number() OVER w AS n FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY recorded_at))
SELECT user_id, location, recorded_at AS valid_from, lead(recorded_at) OVER (PARTITION BY user_id ORDER BY recorded_at) AS valid_to
FROM moved WHERE n = 1 OR location IS DISTINCT FROM before
"""


def location_residents(buyers: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    """``(month, location, residents, moved_in, moved_out)`` for every month in which a location had any.

    Moves are counted per month and location first; the months between two moves
    of a location follow from them.
    """
    dated = buyers.groupBy("user_id", "recorded_at").agg(F.max(F.struct("location")).alias("at"))
    stays = location_stays(dated.select("user_id", F.coalesce("at.location", F.lit(default)).alias("location"), "recorded_at"))
    month = lambda c: (F.year(c) * 12 + F.month(c) - 1).alias("month")
    one, none = F.lit(1).alias("moved_in"), F.lit(0).alias("moved_in")
    moves = stays.select("location", month("valid_from"), one, F.lit(0).alias("moved_out")).unionByName(
        stays.where("valid_to is not null").select("location", month("valid_to"), none, F.lit(1).alias("moved_out"))
    )
    moves = moves.groupBy("location", "month").agg(F.sum("moved_in").alias("moved_in"), F.sum("moved_out").alias("moved_out"))
    last = buyers.agg(month(F.max("recorded_at"))).first()[0] or 0
    by_month = Window.partitionBy("location").orderBy("month")
    counted = moves.withColumn("residents", F.sum(F.col("moved_in") - F.col("moved_out")).over(by_month))
    until = F.coalesce(F.lead("month").over(by_month) - 1, F.lit(last))
    every = counted.withColumn("until", until).withColumn("at", F.explode(F.sequence("month", "until")))
    moved = [F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in ("moved_in", "moved_out")]
    name = F.format_string("%04d-%02d", F.expr("at div 12"), F.col("at") % 12 + 1).alias("month")
    return every.select(name, "location", "residents", *moved).where("residents > 0 or moved_in > 0 or moved_out > 0")


def monthly_location_residents(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers lived in each location at the end of each month, and how many came and left."""
    return location_residents(read_table(spark, folder, "buyers"))


MONTHLY_LOCATION_RESIDENTS_SQL = """
WITH dated AS (
  SELECT user_id, recorded_at, coalesce(max(location), 'UNKNOWN') AS location FROM buyers GROUP BY 1, 2),
m AS (
  SELECT *, lag(location) OVER w AS before, lead(location) OVER w AS after, lead(recorded_at) OVER w AS until
  FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY recorded_at)),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(recorded_at)), date_trunc('month', max(recorded_at)), INTERVAL 1 MONTH)) AS month FROM buyers),
counts AS (
  SELECT month, location,
         count(*) FILTER (recorded_at < month + INTERVAL 1 MONTH AND (until IS NULL OR until >= month + INTERVAL 1 MONTH)) AS residents,
         count(*) FILTER (date_trunc('month', recorded_at) = month AND before IS DISTINCT FROM location) AS moved_in,
         count(*) FILTER (date_trunc('month', until) = month AND after <> location) AS moved_out
  FROM months, m GROUP BY 1, 2)
SELECT strftime(month, '%Y-%m') AS month, location, residents, moved_in, moved_out FROM counts WHERE residents + moved_in + moved_out > 0
"""
