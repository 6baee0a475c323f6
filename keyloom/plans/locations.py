"""Purchases joined to buyers: where products sell, reconciliation and spend.

``purchases`` is the large fact table; ``buyers`` is the user dimension, which
may hold several rows per user (moves, re-sends). User ids are compared exactly
as stored. A purchase whose buyer is unknown -- null user id, no buyers row, or
a buyers row without a location -- is attributed to the location ``UNKNOWN``.

Each job below is a DataFrame function; the functions named after the jobs at
the end of the module bind them to a folder of tables. The ``*_SQL`` constants
state the same results in plain SQL over tables named ``purchases`` and
``buyers``; the test suite checks each job against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators import aggregates as agg
from keyloom.operators import joins, sketches
from keyloom.operators.ordering import ranked_limit
from keyloom.sources.tables import read_table
from keyloom.sources.text import sink_delimited_text
from keyloom.sources.workspace import materialize, new_folder

# Location given to a purchase whose buyer is unknown or has no location.
UNKNOWN = "UNKNOWN"
PURCHASE_COLUMNS = ["transaction_id", "product_id", "user_id", "quantity", "price"]


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "purchases"), read_table(spark, folder, "buyers")


# --------------------------------------------------------------------------- jobs


def attach_locations(purchases: DataFrame, buyers: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Every purchase with the location of each buyers row of its user, or ``default``."""
    return joins.left_join_default(purchases, buyers.select("user_id", "location"), "user_id", {"location": default})


def attach_latest_location(purchases: DataFrame, buyers: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Every purchase exactly once, with the location of its user's latest buyers row.

    The latest row has the greatest ``recorded_at``; ties go to the greatest
    location, null lowest.
    """
    return joins.lookup_join(purchases, buyers, "user_id", ["recorded_at", "location"], {"location": default})


def product_locations(purchases: DataFrame, buyers: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Distinct ``(product_id, location)`` pairs, unknown buyers counting as ``default``.

    Buyers are reduced to distinct ``(user_id, location)`` before the join:
    repeated buyer rows cannot change a set of locations, and the dimension
    side shrinks.
    """
    dim = buyers.select("user_id", "location").distinct()
    located = attach_locations(purchases.select("product_id", "user_id"), dim, default)
    return located.select("product_id", "location").distinct()


def locations_per_product(purchases: DataFrame, buyers: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Per product: its sorted set of distinct buyer locations and their number.

    The purchases are first reduced to distinct ``(product, location)`` pairs by
    a hash aggregation on the map side (a product holding most purchases
    collapses to one row per location in each task), and only those pairs are
    gathered per product. This beats a ``collect_set`` straight over the
    purchases, whose object aggregation falls back to sorting every row once a
    task holds more than a few hundred products.
    """
    pairs = product_locations(purchases, buyers, default)
    sets = pairs.groupBy("product_id").agg(F.sort_array(F.collect_list("location")).alias("locations"))
    return sets.withColumn("n_locations", F.size("locations").cast("bigint"))


def known_locations_count(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per product with at least one matched buyer: distinct non-null matched locations.

    Counted in two levels (distinct ``(product, location)`` pairs, then a count
    per product), both hash aggregations that combine on the map side.
    """
    dim = buyers.select("user_id", "location").distinct()
    matched = joins.inner_join(purchases.select("product_id", "user_id"), dim, "user_id")
    return agg.count_distinct_by_key(matched, "product_id", "location", "n_locations")


def cheapest_price_per_user(buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Minimum price per buyers-side user id after a full match of buyers and purchases.

    Equivalent to ``min(price)`` over a full outer join grouped by the buyers'
    user id, but neither side is joined whole: purchases are first reduced to
    one minimum per user id and buyers to their distinct ids (both combine on
    the map side), so the full join matches at most one row per id on each
    side. Purchases of unknown or null users land on the null buyers-side id
    and pool into one row, present only when such purchases exist.
    """
    mins = purchases.groupBy(F.col("user_id").alias("__p_user")).agg(F.min("price").alias("price"))
    ids = buyers.select("user_id").distinct()
    matched = ids.join(mins, ids["user_id"] == mins["__p_user"], "full")
    return matched.groupBy("user_id").agg(F.min("price").alias("price"))


def unmatched(buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers with no purchase (one row per user id) and purchases with no known buyer."""
    buyer_ids = buyers.select("user_id").distinct()
    bought_ids = purchases.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    idle = buyer_ids.join(bought_ids, "user_id", "left_anti").select(
        F.lit("buyer").alias("side"), "user_id", F.lit(None).cast("string").alias("transaction_id")
    )
    orphan = purchases.join(buyer_ids, purchases["user_id"] == buyer_ids["user_id"], "left_anti").select(
        F.lit("purchase").alias("side"), "user_id", "transaction_id"
    )
    return idle.unionByName(orphan)


def spend_by_location(purchases: DataFrame, buyers: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Purchases, units and spend per buyer location, each purchase counted once.

    Spend is a sum of doubles: prices of any size count, a NaN price makes its
    location's spend NaN, and the last digits may depend on the partitioning.
    """
    located = attach_latest_location(purchases.select("user_id", "quantity", "price"), buyers, default)
    return located.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("spend"),
    )


MATCHED_UNITS_BY_LOCATION_QUERY = """
SELECT b.location, count(*) AS n_rows, sum(CAST(p.quantity AS BIGINT)) AS total_quantity
FROM purchases p JOIN buyers b ON p.user_id = b.user_id
GROUP BY b.location
"""


# ------------------------------------------------------------ bound to tables


def left_join_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with its buyer's location, ``UNKNOWN`` when missing."""
    purchases, buyers = _tables(spark, folder)
    return attach_locations(purchases, buyers)


LEFT_JOIN_DEFAULT_SQL = """
SELECT p.transaction_id, p.product_id, p.user_id, p.quantity, p.price,
       coalesce(b.location, 'UNKNOWN') AS location
FROM purchases p LEFT JOIN buyers b ON p.user_id = b.user_id
"""


def lookup_join_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase once, with the location of its buyer's latest row."""
    purchases, buyers = _tables(spark, folder)
    return attach_latest_location(purchases, buyers)


LATEST_BUYER_CTE = """
latest AS (
  SELECT user_id, location FROM (
    SELECT user_id, location, row_number() OVER (
      PARTITION BY user_id ORDER BY recorded_at DESC, location DESC NULLS LAST) AS rn
    FROM buyers) WHERE rn = 1)
"""

LOOKUP_JOIN_LATEST_SQL = f"""
WITH {LATEST_BUYER_CTE}
SELECT p.transaction_id, p.product_id, p.user_id, p.quantity, p.price,
       coalesce(l.location, 'UNKNOWN') AS location
FROM purchases p LEFT JOIN latest l ON p.user_id = l.user_id
"""


def inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """All (purchase, buyers row) pairs with equal user ids."""
    purchases, buyers = _tables(spark, folder)
    return joins.inner_join(purchases, buyers.select("user_id", "location", "recorded_at"), "user_id")


INNER_JOIN_SQL = """
SELECT p.transaction_id, p.product_id, p.user_id, p.quantity, p.price, b.location, b.recorded_at
FROM purchases p JOIN buyers b ON p.user_id = b.user_id
"""


def _renamed_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.withColumnRenamed("user_id", "purchase_user_id").select(
        "transaction_id", "product_id", "purchase_user_id", "quantity", "price"
    )


def full_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers fully matched with purchases on user id, unmatched rows of both sides kept."""
    purchases, buyers = _tables(spark, folder)
    return joins.full_outer_join(buyers, _renamed_purchases(purchases), "user_id", "purchase_user_id", split="right")


FULL_OUTER_JOIN_SQL = """
SELECT b.user_id, b.location, b.recorded_at, p.transaction_id, p.product_id,
       p.user_id AS purchase_user_id, p.quantity, p.price
FROM buyers b FULL OUTER JOIN purchases p ON b.user_id = p.user_id
"""


def full_join_with_user(spark: SparkSession, folder: str) -> DataFrame:
    """The full match of buyers and purchases plus one combined ``user`` column."""
    purchases, buyers = _tables(spark, folder)
    full = joins.full_outer_join(
        buyers.select("user_id", "location"), _renamed_purchases(purchases), "user_id", "purchase_user_id", split="right"
    )
    return joins.coalesce_join_key(full, "user_id", "purchase_user_id", "user")


FULL_JOIN_WITH_USER_SQL = """
SELECT b.user_id, b.location, p.transaction_id, p.product_id, p.user_id AS purchase_user_id,
       p.quantity, p.price, coalesce(b.user_id, p.user_id) AS "user"
FROM buyers b FULL OUTER JOIN purchases p ON b.user_id = p.user_id
"""


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Matched purchase rows and units per buyer location, answered in SQL over named views."""
    purchases, buyers = _tables(spark, folder)
    return joins.sql_over_views(spark, MATCHED_UNITS_BY_LOCATION_QUERY, purchases=purchases, buyers=buyers)


SQL_OVER_VIEWS_SQL = MATCHED_UNITS_BY_LOCATION_QUERY


def share_of_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase's share of its product's total quantity."""
    purchases = read_table(spark, folder, "purchases").select("transaction_id", "product_id", "quantity")
    return joins.share_of_group(purchases, ["product_id"], "quantity").select(
        "transaction_id", "product_id", "quantity", "total", "share"
    )


SHARE_OF_GROUP_SQL = """
SELECT transaction_id, product_id, quantity, total,
       CASE WHEN total = 0 THEN NULL ELSE CAST(quantity AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (SELECT transaction_id, product_id, quantity,
             CAST(sum(quantity) OVER (PARTITION BY product_id) AS BIGINT) AS total
      FROM purchases)
"""


def union_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers (tag ``L``, value location) and purchases (tag ``P``, value product) as one keyed bag."""
    purchases, buyers = _tables(spark, folder)
    # Source tags: "L" marks a buyer (location) record, "P" a purchase (product) record.
    tagged = {
        "L": buyers.select("user_id", F.col("location").alias("value")),
        "P": purchases.select("user_id", F.col("product_id").alias("value")),
    }
    return joins.union_tagged(tagged, key="user_id", value="value")


UNION_TAGGED_SQL = """
SELECT user_id, 'L' AS tag, location AS value FROM buyers
UNION ALL
SELECT user_id, 'P' AS tag, product_id AS value FROM purchases
"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases re-keyed by user: (user id, product id)."""
    purchases = read_table(spark, folder, "purchases")
    return joins.project_columns(purchases, [("user_id", "user_id"), ("product_id", "product_id")])


PROJECT_COLUMNS_SQL = "SELECT user_id, product_id FROM purchases"


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (product, location) pairs with the ``UNKNOWN`` default applied."""
    purchases, buyers = _tables(spark, folder)
    return product_locations(purchases, buyers)


DISTINCT_ROWS_SQL = """
SELECT DISTINCT p.product_id, coalesce(b.location, 'UNKNOWN') AS location
FROM purchases p LEFT JOIN buyers b ON p.user_id = b.user_id
"""


def unique_locations_per_product(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Flagship: each product's distinct buyer locations (sorted) and their number.

    The result is materialized once in the shared folder, written as text lines
    ``product<TAB>location,location,...`` (one per product), and returned. The lines go to
    ``out``, by default a new folder, under Spark's save mode ``mode``.
    """
    purchases, buyers = _tables(spark, folder)
    result = materialize(locations_per_product(purchases, buyers), "unique_locations_per_product")
    sink_delimited_text(result, out or new_folder(spark, "unique_locations_text"), "\t", mode, cols=["product_id", "locations"])
    return result


UNIQUE_LOCATIONS_PER_PRODUCT_SQL = """
SELECT product_id, array_agg(DISTINCT location ORDER BY location) AS locations,
       count(DISTINCT location) AS n_locations
FROM (SELECT p.product_id, coalesce(b.location, 'UNKNOWN') AS location
      FROM purchases p LEFT JOIN buyers b ON p.user_id = b.user_id)
GROUP BY product_id
"""


def known_locations_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null locations among each product's matched buyers."""
    purchases, buyers = _tables(spark, folder)
    return known_locations_count(purchases, buyers)


KNOWN_LOCATIONS_PER_PRODUCT_SQL = """
SELECT p.product_id, count(DISTINCT b.location) AS n_locations
FROM purchases p JOIN buyers b ON p.user_id = b.user_id
GROUP BY p.product_id
"""


def min_price_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest purchase per buyer; orphan purchases pool under a null user id."""
    purchases, buyers = _tables(spark, folder)
    return cheapest_price_per_user(buyers, purchases)


MIN_PRICE_PER_USER_SQL = """
SELECT b.user_id, min(p.price) AS price
FROM buyers b FULL OUTER JOIN purchases p ON b.user_id = p.user_id
GROUP BY b.user_id
"""


def unmatched_users_and_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation of buyers without purchases and purchases without buyers."""
    purchases, buyers = _tables(spark, folder)
    return unmatched(buyers, purchases)


UNMATCHED_USERS_AND_PURCHASES_SQL = """
SELECT 'buyer' AS side, b.user_id, CAST(NULL AS VARCHAR) AS transaction_id
FROM (SELECT DISTINCT user_id FROM buyers) b
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = b.user_id)
UNION ALL
SELECT 'purchase' AS side, p.user_id, p.transaction_id
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.user_id = p.user_id)
"""


def top_products_by_location_reach(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products bought in the most distinct locations (``UNKNOWN`` included)."""
    purchases, buyers = _tables(spark, folder)
    counts = product_locations(purchases, buyers).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_locations"))
    return ranked_limit(counts, [F.col("n_locations").desc(), F.col("product_id").asc()], 10)


TOP_PRODUCTS_BY_LOCATION_REACH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_locations DESC, product_id) AS INTEGER) AS rank,
       product_id, n_locations
FROM ({UNIQUE_LOCATIONS_PER_PRODUCT_SQL})
ORDER BY rank LIMIT 10
"""


def location_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and spend per location, using each buyer's latest location."""
    purchases, buyers = _tables(spark, folder)
    return spend_by_location(purchases, buyers)


LOCATION_SPEND_TOTALS_SQL = f"""
WITH {LATEST_BUYER_CTE},
located AS (
  SELECT p.quantity, p.price, coalesce(l.location, 'UNKNOWN') AS location
  FROM purchases p LEFT JOIN latest l ON p.user_id = l.user_id)
SELECT location, count(*) AS n_purchases, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(quantity * price) AS spend
FROM located GROUP BY location
"""


def count_distinct_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct buyers per product."""
    purchases = read_table(spark, folder, "purchases")
    return agg.count_distinct_by_key(purchases, "product_id", "user_id", "n_users")


COUNT_DISTINCT_BY_KEY_SQL = """
SELECT product_id, count(DISTINCT user_id) AS n_users FROM purchases GROUP BY product_id
"""


def distinct_set_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted distinct buyers of each product, with their number."""
    purchases = read_table(spark, folder, "purchases")
    return agg.distinct_set_by_key(purchases, "product_id", "user_id", "users", "n_users")


DISTINCT_SET_BY_KEY_SQL = """
SELECT product_id,
       coalesce(array_agg(DISTINCT user_id ORDER BY user_id) FILTER (WHERE user_id IS NOT NULL),
                CAST([] AS VARCHAR[])) AS users,
       count(DISTINCT user_id) AS n_users
FROM purchases GROUP BY product_id
"""


def min_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest price per purchase user id, null user ids forming one group."""
    purchases = read_table(spark, folder, "purchases")
    return agg.min_by_key(purchases, "user_id", "price")


MIN_BY_KEY_SQL = "SELECT user_id, min(price) AS price FROM purchases GROUP BY user_id"


def approx_locations_per_product(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of each product's distinct buyer locations (``UNKNOWN`` included)."""
    purchases, buyers = _tables(spark, folder)
    located = attach_locations(purchases.select("product_id", "user_id"), buyers.select("user_id", "location").distinct())
    est = sketches.approx_distinct_by_key(located, "product_id", "location", rsd, "n_locations_est")
    return est.withColumn("n_locations_est", F.greatest(F.col("n_locations_est"), F.lit(1)).cast("bigint"))


def top_products_per_location(purchases: DataFrame, buyers: DataFrame, k: int = 3) -> DataFrame:
    """Per buyer location (latest buyer row, ``UNKNOWN`` default): the ``k`` products with the most units.

    Units are summed per ``(location, product)`` first (map-side partial sums);
    a rank filter over ``row_number`` lets Spark keep only the best ``k`` per
    location inside each task before the final shuffle, so a location holding
    most purchases is reduced early. Ties go to the smaller product id.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    located = attach_latest_location(purchases.select("product_id", "user_id", "quantity"), buyers)
    units = located.groupBy("location", "product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    units = units.where(F.col("units").isNotNull())
    w = Window.partitionBy("location").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("location", "rank", "product_id", "units")


def top_products_by_location(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three products with the most units bought in each buyer location."""
    purchases, buyers = _tables(spark, folder)
    return top_products_per_location(purchases, buyers, k)


TOP_PRODUCTS_BY_LOCATION_SQL = f"""
WITH {LATEST_BUYER_CTE},
units AS (
  SELECT coalesce(l.location, 'UNKNOWN') AS location, p.product_id, CAST(sum(p.quantity) AS BIGINT) AS units
  FROM purchases p LEFT JOIN latest l ON p.user_id = l.user_id
  GROUP BY 1, 2 HAVING sum(p.quantity) IS NOT NULL)
SELECT location, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY units DESC, product_id) AS rank FROM units)
WHERE rank <= 3
"""
