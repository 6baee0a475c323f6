"""Exact deduplication in two passes over a Bloom filter.

The first pass counts how many texts fall on each slot of a Bloom filter and
keeps the slots hit twice or more as a bitmap. The second pass tests every
text's slots against that bitmap: a text with a slot of its own has no copy and
passes straight through, and only the rest are shuffled and compared by their
SHA-256. A false alarm of the filter costs one shuffled row, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import BLANK, read_corpus, whole_text
from keyloom.sources.workspace import materialize

# Bits of one stored bitmap, as Spark's bitmap functions lay them out.
BITMAP_BITS = 32768


def text_digest(text: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text without its blank characters; null counts as empty."""
    return F.sha2(F.regexp_replace(whole_text(text), BLANK + "+", ""), 256)


def _slot(digest: str, which: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(which), digest), F.lit(slots))


def repeated_slots(digests: DataFrame, slots: int, digest: str = "digest") -> DataFrame:
    """The Bloom filter's slots hit at least twice, as ``(bitmap_no, bits)`` rows of 4 KB each.

    At most ``slots / 32768`` rows, whatever the number of texts.
    """
    hit = digests.select(F.explode(F.array(_slot(digest, 0, slots), _slot(digest, 1, slots))).alias("slot"))
    twice = hit.groupBy("slot").count().where("count > 1")
    return twice.groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("bitmap_no")).agg(
        F.bitmap_construct_agg(F.pmod("slot", F.lit(BITMAP_BITS))).alias("bits")
    )


def flag_possible_copies(df: DataFrame, bitmaps: DataFrame, slots: int, digest: str, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: whether both slots of ``digest`` were hit twice or more.

    The bitmaps are broadcast; ``slots`` bounds them to ``slots / 8`` bytes.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    out = df.select(row, *[_slot(digest, i, slots).alias(f"slot{i}") for i in (0, 1)])
    for i in (0, 1):
        side = F.broadcast(bitmaps.select(F.col("bitmap_no").alias(f"no{i}"), F.col("bits").alias(f"bits{i}")))
        out = out.join(side, F.expr(f"slot{i} div {BITMAP_BITS}") == F.col(f"no{i}"), "left")
    set_ = [
        F.expr(f"coalesce(shiftright(cast(conv(hex(substring(bits{i}, cast(slot{i} % {BITMAP_BITS} div 8 as int) + 1, 1)), 16, 10) as int), cast(slot{i} % 8 as int)) % 2 = 1, false)")
        for i in (0, 1)
    ]
    return out.select("row.*", (set_[0] & set_[1]).alias(flag))


def _slots(rows: int, max_filter_bytes: int) -> int:
    """A power of two with 16 slots a row or more, bounded by ``max_filter_bytes``."""
    return min(max(BITMAP_BITS, 1 << (16 * max(rows, 1) - 1).bit_length()), 8 * max_filter_bytes)


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bytes: int = 1 << 26) -> DataFrame:
    """Every row's group of equal texts and whether the row stays.

    Texts are equal when they agree after deleting blank characters; null counts
    as empty, so empty texts form one group. Of a group the longest original
    text stays (in code points), then the smallest id; a null id loses to any
    other. Rows that share both id and text share one verdict. Returns the id,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` in this order; other
    input columns are not read. An empty table gives an empty result.

    ``max_filter_bytes`` bounds the broadcast filter (64 MB). Tables beyond about
    30 million rows fill it more, which sends more rows through the shuffle and
    changes nothing else.
    """
    rows = materialize(df.select(F.col(id_col).alias("id"), F.length(whole_text(text_col)).alias("n"), text_digest(text_col).alias("digest")), "digests")
    slots = _slots(rows.count(), max_filter_bytes)
    flagged = flag_possible_copies(rows, repeated_slots(rows, slots), slots, "digest", "maybe")
    shuffled = flagged.where("maybe")
    groups = shuffled.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("n"), F.col("id").isNull(), "id")).alias("best"))
    groups = materialize(groups, "groups")  # stored, so that the join below may split a large group
    compared = shuffled.join(groups, "digest").select("id", F.col("best.id").alias("keep_id"), "group_size", "digest")
    alone = flagged.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest")
    both = compared.unionByName(alone)
    return both.select(F.col("id").alias(id_col), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bytes: int = 1 << 26) -> DataFrame:
    """``df`` with one whole row of each group of equal texts (see `exact_copies`), columns unchanged.

    Rows without a possible copy are not shuffled. Of rows that repeat both id
    and text, one stays.
    """
    copies = materialize(exact_copies(df, id_col, text_col, max_filter_bytes), "copies")
    repeated = copies.where("group_size > 1").select(F.col("text_sha256").alias("digest"))
    slots = _slots(copies.count(), max_filter_bytes)
    bitmaps = materialize(repeated_slots(repeated, slots), "filter")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    flagged = flag_possible_copies(df.select(row, F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), bitmaps, slots, "digest", "maybe")
    stay = copies.where("kept").select(F.col(id_col).alias("stay_id"), F.col("text_sha256").alias("stay_digest")).distinct()
    compared = flagged.where("maybe").join(stay, F.expr("id <=> stay_id and digest = stay_digest"), "left_semi").dropDuplicates(["id", "digest"])
    return flagged.where("not maybe").select("row.*").unionByName(compared.select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts among all documents, and which document of each stays."""
    return exact_copies(read_corpus(spark, folder))
