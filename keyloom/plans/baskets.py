"""Products by what buyers spend on them, products that the same buyers tend to buy, and what to recommend to each buyer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators.ordering import running_totals
from keyloom.sources.tables import read_table
from keyloom.sources.workspace import materialize


def _common_products(purchases: DataFrame, one_in: int) -> tuple[DataFrame, DataFrame, int]:
    """Each buyer's distinct products, the products that one in ``one_in`` buyers has with their ``n`` buyers, and the number of all buyers."""
    if not isinstance(one_in, int) or one_in < 1:
        raise ValueError(f"one_in must be a positive integer, got {one_in!r}")
    baskets = materialize(purchases.where("user_id is not null").select("user_id", "product_id").distinct(), "baskets")
    buyers = baskets.agg(F.count_distinct("user_id")).first()[0]
    counts = baskets.where("product_id is not null").groupBy("product_id").agg(F.count("*").alias("n"))
    return baskets, materialize(counts.where(F.col("n") * one_in >= buyers), "products"), buyers


def bought_together(purchases: DataFrame, one_in: int = 1000) -> DataFrame:
    """Ordered product pairs that at least one in ``one_in`` buyers has, with confidence and lift.

    A buyer's basket is the set of products on all rows of its user id; rows
    without a user belong to nobody. A pair can only be frequent when both products
    are, so rare products leave the baskets before any pair is made. What is left is
    at most ``one_in`` times the mean basket size in distinct products, however many
    buyers there are, and that bounds the pairs of the largest basket too. Pairs are
    counted inside each task before they are shuffled.
    """
    baskets, products, buyers = _common_products(purchases, one_in)
    often = F.col("n") * one_in >= buyers
    left = baskets.join(products.select("product_id"), "product_id", "left_semi").select("user_id", F.col("product_id").alias("a"))
    right = left.select("user_id", F.col("a").alias("b"))
    pairs = left.join(right, "user_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n")).where(often)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "n").select("p.a", "p.b", "n")
    first, second = (products.select(F.col("product_id").alias(c), F.col("n").alias(f"n_{c}")) for c in "ab")
    found = both.join(first, "a").join(second, "b")
    confidence = F.col("n") / F.col("n_a")
    return found.select(
        F.col("a").alias("product_id"), F.col("b").alias("also_bought"), F.col("n").alias("n_buyers"),
        confidence.alias("confidence"), (F.col("n").cast("double") * buyers / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, folder: str, one_in: int = 1000) -> DataFrame:
    """Frequent pairs of products, bought by at least one in ``one_in`` buyers, and how strong the link is."""
    return bought_together(read_table(spark, folder, "purchases"), one_in)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE user_id IS NOT NULL),
total AS (SELECT count(DISTINCT user_id) AS buyers FROM basket),
product AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),
pair AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
  FROM basket x JOIN basket y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT a AS product_id, b AS also_bought, pair.n AS n_buyers, pair.n / p.n AS confidence, (pair.n / p.n) / (q.n / buyers) AS lift
FROM pair JOIN product p ON p.product_id = a JOIN product q ON q.product_id = b, total
WHERE 1000 * pair.n >= buyers
"""


def _count_strips(together: DataFrame, products: DataFrame, size: int, width: int) -> DataFrame:
    """The square table of pair counts in strips of ``width`` columns: ``(strip, counts, buyers)``.

    ``counts`` holds an array for each place; the entry of a product with itself is so
    low that no sum with it gets above zero. ``buyers`` are those of the strip's products.
    """
    every = products.select("place", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("other"))
    floor = every.withColumn("n", F.when(F.col("place") == F.col("other"), -(1 << 62)).otherwise(0).cast("long"))
    cells = together.unionByName(floor).groupBy("place", "other").agg(F.sum("n").alias("n"))
    strip = F.floor(F.col("other") / width).alias("strip")
    lines = cells.groupBy(strip, "place").agg(F.sort_array(F.collect_list(F.struct("other", "n")))["n"].alias("line"))
    strips = lines.groupBy("strip").agg(F.sort_array(F.collect_list(F.struct("place", "line")))["line"].alias("counts"))
    own = products.withColumnRenamed("place", "other")
    return strips.join(own.groupBy(strip).agg(F.sort_array(F.collect_list(F.struct("other", "n")))["n"].alias("buyers")), "strip")


def _best_of_strip(n: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's function that ranks the products of a strip for each basket of a block and keeps ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for baskets, strip, lines, buyers in zip(*map(batch.column, ("baskets", "strip", "counts", "buyers"))):
                users, items = baskets.values.flatten()
                counts = lines.values.flatten().to_numpy().reshape(len(lines.values), -1)
                places, sizes = items.flatten().to_numpy(), items.value_lengths().to_numpy()
                starts, largest = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable")
                step = max((1 << 19) // counts.shape[1], 1)  # keeps the sums of few baskets at a time
                for some in (largest[k : k + step] for k in range(0, len(largest), step)):
                    shared = np.zeros((len(some), counts.shape[1]), dtype=np.int64)
                    for k in range(sizes[some[0]]):  # adds the product at position k of every basket that has one
                        longer = np.searchsorted(-sizes[some], -k)
                        shared[:longer] += counts[places[starts[some[:longer]] + k]]
                    scores, every, found = shared / buyers.values.to_numpy(), np.arange(len(some)), []
                    for rank in range(1, min(n, counts.shape[1]) + 1):
                        best = scores.argmax(axis=1)  # the first of equals
                        score = scores[every, best]
                        kept = score > 0
                        if not kept.any():
                            break
                        found.append((some[kept], np.full(kept.sum(), rank), best[kept] + strip.as_py() * width, score[kept]))
                        scores[every, best] = -np.inf
                    if found:
                        owner, ranks, place, score = map(np.concatenate, zip(*found))
                        columns = [users.take(pa.array(owner)), pa.array(ranks, pa.int32()), pa.array(place, pa.int32()), pa.array(score)]
                        yield pa.RecordBatch.from_arrays(columns, names=["user_id", "rank", "place", "score"])

    return run


def recommendations(purchases: DataFrame, n: int = 5, one_in: int = 1000, cells: int = 1 << 22, block: int = 10_000) -> DataFrame:
    """For each buyer the ``n`` best products that they have not bought, ranked from 1.

    A product's score is the mean, over its buyers, of the number of products that
    their basket shares with this one; equal scores go by product id. Buyers for
    whom no product scores above zero have no row. Products that fewer than one in
    ``one_in`` buyers has are left out of all baskets.

    The score adds up how often each product of the basket was bought together with
    the candidate, so baskets are never compared with each other. The counts form a
    square table over the common products, of which there are at most ``one_in``
    times the mean basket size. Blocks of about ``block`` baskets meet it in strips of
    at most ``cells`` numbers and keep ``n`` products a buyer, so no row for each
    buyer and candidate is ever shuffled.
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    baskets, products, buyers = _common_products(purchases, one_in)
    order = F.row_number().over(Window.orderBy("product_id")) - 1
    products = materialize(products.select("product_id", "n", order.alias("place")), "places")
    items = materialize(baskets.join(products, "product_id").groupBy("user_id").agg(F.collect_list("place").alias("items")), "items")
    pairs = items.select("items", F.explode("items").alias("place")).select("place", F.explode("items").alias("other"))
    together = pairs.where("place <> other").groupBy("place", "other").agg(F.count("*").alias("n"))
    size = products.count()
    width = max(cells // max(size, 1), 1)
    strips = materialize(_count_strips(together, products, size, width), "strips")
    if size * size <= 4 * cells:
        strips = F.broadcast(strips)  # A shuffled join would gather all blocks at the few strips.

    n_blocks = buyers // block + 1
    number = F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).alias("block")
    # A stated number of partitions keeps Spark from joining these small but costly blocks into one task.
    blocks = items.select("*", number).repartition(n_blocks, "block").groupBy("block").agg(F.collect_list(F.struct("user_id", "items")).alias("baskets"))
    last = max(size - 1, 0) // width
    met = blocks.select("baskets", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("strip")).join(strips, "strip")
    kind = purchases.schema["user_id"].dataType.simpleString()
    found = met.select("baskets", "strip", "counts", "buyers").mapInArrow(_best_of_strip(n, width), f"user_id {kind}, rank int, place int, score double")
    if last:  # Each strip has ranked its own products only.
        rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "place"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= n)
    return found.join(products, "place").select("user_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` products to recommend to each buyer, by what buyers of similar baskets have."""
    return recommendations(read_table(spark, folder, "purchases"), n)


PRODUCT_RECOMMENDATIONS_SQL = """
WITH basket AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE user_id IS NOT NULL),
product AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1 HAVING 1000 * count(*) >= (SELECT count(DISTINCT user_id) FROM basket)),
common AS (SELECT * FROM basket SEMI JOIN product USING (product_id)),
pair AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
  FROM common x JOIN common y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
total AS (SELECT user_id, b AS product_id, sum(pair.n) AS shared FROM common JOIN pair ON a = common.product_id GROUP BY 1, 2),
scored AS (SELECT user_id, product_id, shared / n AS score FROM total ANTI JOIN common USING (user_id, product_id) JOIN product USING (product_id))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_id, score
FROM scored WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, product_id) QUALIFY rank <= 5
"""


def abc_classes(purchases: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products by falling spend, in class A up to ``a_share`` of all spend, then B up to ``b_share``, then C.

    A product's class depends on the share of the products before it. Spend is in cents
    and takes rows with a quantity and a finite price above zero.
    """
    counts = (F.col("quantity") > 0) & (F.col("price") > 0) & (F.col("price") < float("inf"))
    cents = F.when(counts, F.col("quantity") * F.round(F.round("price", 2) * 100).cast("long")).otherwise(0)
    spend = purchases.groupBy("product_id").agg(F.sum(cents).alias("spend_cents"))
    placed = running_totals(spend, [F.col("spend_cents").desc(), F.col("product_id")], "spend_cents")
    total = placed.agg(F.sum("spend_cents")).first()[0] or 0
    before = F.col("so_far") / total if total else F.lit(1.0)
    share = (F.col("so_far") + F.col("spend_cents")) / total if total else F.lit(None).cast("double")
    label = F.when(F.col("spend_cents") == 0, "C").when(before < a_share, "A").when(before < b_share, "B").otherwise("C")
    return placed.select("product_id", "spend_cents", "position", share.alias("cumulative_share"), label.alias("abc_class"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's spend, its place among all and its class."""
    return abc_classes(read_table(spark, folder, "purchases"))


PRODUCT_ABC_CLASSES_SQL = """
WITH p AS (
  SELECT product_id, CAST(sum(CASE WHEN quantity > 0 AND price > 0 AND isfinite(price) THEN quantity * CAST(round(price * 100) AS BIGINT) ELSE 0 END) AS BIGINT) AS spend_cents
  FROM purchases GROUP BY 1),
r AS (
  SELECT *, row_number() OVER w AS position, sum(spend_cents) OVER w AS running, sum(spend_cents) OVER () AS total
  FROM p WINDOW w AS (ORDER BY spend_cents DESC, product_id))
SELECT product_id, spend_cents, position, CAST(running / total AS DOUBLE) AS cumulative_share,
       CASE WHEN spend_cents = 0 THEN 'C' WHEN (running - spend_cents) / total < 0.8 THEN 'A' WHEN (running - spend_cents) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
