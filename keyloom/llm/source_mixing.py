"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks. The mix is a
set of slots, one block each. Every slot is dealt to an output shard by a
pseudorandom draw, so the counts of the sources in a shard are one multinomial
draw, given that the totals over all shards meet the targets exactly. A source's
slots run through a pseudorandom permutation of its block numbers, once per pass
over the source, and slots and blocks meet in a join on the block number.
Everything runs as DataFrame expressions; null is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.corpus import WORD, read_corpus, whole_text
from keyloom.sources.workspace import materialize

# Rounds of the permutation; about six for each doubling of the number of blocks mix it well.
ROUNDS = 120

# Parts in which each source's documents are laid out, so that a large source
# is numbered by many tasks.
PARTS = 4096


def source_targets(parts: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target, source_no)`` from rows of ``(source, words)``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the words of all. No source is used more than ``max_repeats`` times; what it
    cannot take goes to the others by weight. With the sources in order of the
    share at which they reach their limit, the common share per unit of weight
    is the largest of ``words left / weight left``. There is one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sized = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    sized = sized.withColumn("source_no", F.row_number().over(order)).withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
    sized = sized.withColumn("most", max_repeats * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    share = sized.withColumn("left", left).withColumn("share", F.max("left").over(every))
    return share.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("share")).alias("target"), "source_no")


def lay_out(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_repeats: int = 3) -> DataFrame:
    """One row per input row: its words' place among its source's words, and the source's target.

    ``start`` is the number of the row's first word in the source. ``(source_no,
    part, part_row)`` tells repeated rows apart.
    """
    sizes = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"))
    sizes = materialize(sizes.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(PARTS)).cast("int")), "sizes")
    parts = materialize(sizes.groupBy("source", "part").agg(F.sum("size").alias("words")), "parts")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(parts, max_repeats).withColumnRenamed("source", "of")
    offsets = parts.select("source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.join(targets, F.expr("source <=> of")).select(F.col("source").alias("of"), F.col("part").alias("of_part"), "offset", "source_size", "target", "source_no")
    inside = Window.partitionBy("source", "part").orderBy(F.xxhash64("id"), "id", "size")
    placed = sizes.withColumn("part_row", F.row_number().over(inside)).withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(offsets, F.expr("source <=> of and part = of_part"))
    return placed.select("id", "source_no", "part", "part_row", "size", (F.col("start") + F.col("offset")).alias("start"), "source_size", "target")


def permuted(number: str, size: str, *key: Column | str) -> Column:
    """``number``, one of 0 to ``size`` - 1, under a pseudorandom permutation that ``key`` selects.

    In each round the numbers form pairs with one sum modulo ``size``, and a keyed
    hash of the pair decides whether its two numbers change places.
    """
    keyed = F.struct(F.col(number).alias("at"), F.col(size).alias("size"), F.xxhash64(*key).alias("key"))
    own = F.transform(F.array(keyed), lambda k: F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), k["at"], lambda at, r: _swapped(at, k["size"], F.xxhash64(k["key"], r))))
    return own[0]


def _swapped(at: Column, size: Column, key: Column) -> Column:
    partner = F.pmod(F.pmod(key, size) - at, size)
    return F.when(F.xxhash64(key, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)


def draw_slots(placed: DataFrame, block_words: int, slots_per_shard: int, seed: int) -> DataFrame:
    """The mix: ``(source_no, pass_no, block, slot_words, shard, position)``, one row per slot.

    A source whose target is ``q`` whole passes and a rest gets every block ``q``
    times; the rest follows the permuted order, its last block cut to the word.
    The short block at a source's end comes last in every pass.
    """
    sources = placed.select("source_no", "source_size", F.round("target").cast("long").alias("wanted")).distinct().where("source_size > 0 and wanted > 0")
    slots = (
        sources.withColumn("shards", F.expr(f"ceil(sum(wanted) over () / {block_words * slots_per_shard})"))
        .withColumn("pass_no", F.explode(F.expr("sequence(0L, (wanted - 1) div source_size)")))
        .withColumn("wanted", F.least(F.col("source_size"), F.expr("wanted - pass_no * source_size")))
        .withColumn("whole", F.expr(f"source_size div {block_words}"))
        .withColumn("slots", F.expr(f"(wanted + {block_words - 1}) div {block_words}"))
        .withColumn("run", F.explode(F.expr("sequence(0L, (slots - 1) div 10000)")))
        .repartition("source_no", "pass_no", "run")
        .withColumn("slot", F.explode(F.expr("sequence(run * 10000, least(slots, (run + 1) * 10000) - 1)")))
    )
    draw = F.xxhash64(F.lit(seed), "source_no", "pass_no", "slot", F.lit("shard"))
    return slots.select(
        "source_no",
        "pass_no",
        F.when(F.col("slot") < F.col("whole"), permuted("slot", "whole", F.lit(seed), "source_no", "pass_no")).otherwise(F.col("whole")).alias("block"),
        F.least(F.lit(block_words), F.expr(f"wanted - slot * {block_words}")).alias("slot_words"),
        F.pmod(draw, "shards").alias("shard"),
        draw.alias("position"),
    )


def mix_sources(placed: DataFrame, block_words: int = 1024, slots_per_shard: int = 4096, seed: int = 7) -> DataFrame:
    """What the mix takes: one row per slot and document in its block.

    ``placed`` comes from `lay_out`. Columns: ``shard`` and ``position`` (where
    the slot goes), ``pass_no``, the document's ``id, source_no, part, part_row,
    size``, and ``first`` and ``n_words``, the run of the document's words that is
    taken. Empty documents are in no block. Runs with one seed agree.
    """
    first_block = F.expr(f"start div {block_words}")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first_block, F.expr(f"(start + size - 1) div {block_words}"))))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    slots = draw_slots(placed, block_words, slots_per_shard, seed)
    end = F.least(F.expr("start + size"), F.col("block") * block_words + F.col("slot_words"))
    joined = pieces.join(slots, ["source_no", "block"]).withColumn("first", begin - F.col("start")).withColumn("n_words", end - begin)
    return joined.where("n_words > 0").select("shard", "position", "pass_no", "id", "source_no", "part", "part_row", "size", "first", "n_words")


def mixed_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as rows of ``df``: each document once per pass that takes words of it.

    A pass that takes a whole document returns its text unchanged. Where the
    target ends inside a source, the last pass returns the taken words joined by
    single spaces. All other columns stay as they are. Rows that repeat an id each
    get the runs of words that the first of them has in the mix.
    """
    placed = materialize(lay_out(df, id_col, text_col, source_col), "layout")
    runs = mix_sources(placed, **options).groupBy("id", "pass_no", "size", "part_row").agg(F.sum("n_words").alias("taken"), F.sort_array(F.collect_list(F.struct("first", "n_words"))).alias("runs"))
    runs = runs.groupBy("id", "pass_no").agg(F.min(F.struct("part_row", "size", "taken", "runs")).alias("r")).select("id", "r.*")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    joined = df.select(row, F.col(id_col).alias("row_id")).join(runs, F.expr("row_id <=> id"))
    words = F.regexp_extract_all(F.col(f"row.{text_col}"), F.lit(WORD), 0)
    cut = F.when(F.col("taken") < F.col("size"), words)
    part = F.array_join(F.flatten(F.transform("runs", lambda r: F.slice("cut", (r["first"] + 1).cast("int"), r["n_words"].cast("int")))), " ")
    text = F.when(F.col("cut").isNull(), F.col(f"row.{text_col}")).otherwise(part)
    return joined.withColumn("cut", cut).select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in df.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    placed = materialize(lay_out(read_corpus(spark, folder)), "layout")
    taken = mix_sources(placed).groupBy("source_no", "part", "part_row").agg(F.sum("n_words").alias("taken"))
    joined = placed.join(taken, ["source_no", "part", "part_row"], "left")
    return joined.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
