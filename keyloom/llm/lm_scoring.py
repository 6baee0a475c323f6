"""Language-model scores by deleted interpolation.

A word's probability mixes three estimates: its share among what followed the
word before it, its share among all words, and one even share for every word.
The mixture depends on how often the word before was seen, in buckets that
double. The mixture weights come from expectation-maximisation: each half of the
training documents is held out ("deleted") once, while the other half gives the
counts. The final counts cover all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.blocks import answer, answers_in_order, ask, in_blocks, part_bits
from keyloom.llm.corpus import WORD, read_corpus, whole_text
from keyloom.sources.workspace import materialize

# Buckets of the context's count: 0, 1, 2-3, 4-7, and so on.
BUCKETS = 48

# The mark at a text's end and before its first word. No word holds a blank.
EDGE = b" "

# Stands for the logarithm of an estimate that is zero.
NEVER = -9999


class Words:
    """The words of a block of texts and its distinct word pairs, with hashed keys for both.

    Words have even keys and pairs have odd ones.
    """

    def __init__(self, texts: pa.ChunkedArray):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
        full = np.asarray(pc.binary_length(split.flatten())) > 0  # blanks at a text's edges leave empty words
        ends = np.concatenate([[0], np.cumsum(full)])[np.asarray(split.offsets)[1:] - split.offsets[0].as_py()]
        coded = split.flatten().filter(pa.array(full)).dictionary_encode()
        del split
        names = [*coded.dictionary.cast(pa.binary()).to_pylist(), EDGE]
        edge, size = len(names) - 1, len(names)
        self.sizes = np.diff(ends, prepend=0) + 1
        self.word = np.insert(np.asarray(coded.indices).astype(np.int64), ends, edge)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, size)
        before = np.concatenate([[edge], self.word[:-1]])
        pairs, self.pair = np.unique(before * size + self.word, return_inverse=True)
        self.left, self.right = pairs // size, pairs % size
        both = self.hashes[self.left] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.right]
        both = (both ^ (both >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        both ^= both >> np.uint64(32)
        keys = np.concatenate([self.hashes & ~np.uint64(1), both | np.uint64(1)])
        self.keys, self.place = np.unique(keys, return_inverse=True)

    def counts(self, counted: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts that ``counted`` marks."""
        use = np.repeat(counted, self.sizes)
        each = np.concatenate([np.bincount(self.word[use], minlength=len(self.hashes)), np.bincount(self.pair[use], minlength=len(self.left))])
        return np.bincount(self.place, each, len(self.keys)).astype(np.int64)

    def seen(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per distinct pair: the counts of the pair, of its left word and of its right word."""
        each = totals[self.place]
        word, pair = each[: len(self.hashes)], each[len(self.hashes) :]
        return pair, word[self.left], word[self.right]


def _bucket(left: np.ndarray) -> np.ndarray:
    return np.frexp(left.astype(np.float64))[1]


def _held_out(words: Words, half: np.ndarray, totals: np.ndarray, tokens: list[int]) -> pa.StructArray:
    """A block's training words, added up by what the half without their text says of them.

    ``bucket`` is that of the word before; ``pair`` and ``word`` are the first two
    estimates in steps of an eighth of a doubling.
    """
    found = []
    for own, other in (0, 1), (1, 0):
        times = np.bincount(words.pair[np.repeat(half == own, words.sizes)], minlength=len(words.left))
        pair, left, right = [each[times > 0] for each in words.seen(totals[:, other])]
        with np.errstate(divide="ignore"):
            steps = 8 * np.log2([pair / np.maximum(left, 1), right / max(tokens[other], 1)])
        rows = np.stack([_bucket(left), *np.where(np.isfinite(steps), np.round(steps), NEVER)]).astype(np.int64)
        codes, place = np.unique((rows[0] << 40) + (rows[1] - NEVER << 20) + rows[2] - NEVER, return_inverse=True)
        n = np.bincount(place, times[times > 0], len(codes)).astype(np.int64)
        found.append([codes >> 40, (codes >> 20 & 0xFFFFF) + NEVER, (codes & 0xFFFFF) + NEVER, n])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["bucket", "pair", "word", "n"])


def learn_weights(rows: np.ndarray, distinct: int, rounds: int = 40) -> np.ndarray:
    """Mixture weights (bucket, estimate) from rows of ``bucket, pair, word, n`` for held-out words.

    Expectation-maximisation runs over this table, whose size does not depend on the
    number of documents. A bucket without held-out words takes the weights of the
    bucket below; if there are none below either, the estimates weigh the same.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.9, 0.1  # nothing followed a word that was never seen
    for bucket in range(BUCKETS):
        own = rows[rows[:, 0] == bucket]
        if not len(own):
            weights[bucket] = weights[bucket - 1 if bucket > 1 else bucket]
            continue
        shares = np.stack([np.where(own[:, k] > NEVER, 2.0 ** (own[:, k] / 8), 0) for k in (1, 2)] + [np.full(len(own), 1 / (distinct + 1))])
        mix = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = mix[:, None] * shares
            mix = (part / part.sum(axis=0) * own[:, 3]).sum(axis=1) / own[:, 3].sum()
        weights[bucket] = 0.999 * mix + 0.001 * np.array([0, 0.5, 0.5])
    return weights


def score_texts(df: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``train`` holds.

    A-Z are lower-cased; a text's tokens are its words and one end mark, so an
    empty or null text has one token. Returns ``id, trained, n_tokens, n_known``
    (tokens seen in training), ``train_tokens, train_words`` (all and distinct),
    ``base_score`` (each word by its count plus one) and ``score``. Both the counts
    and the mixture weights cover all training documents. Without training rows
    every word has the same share.
    """
    text, train = whole_text(text_col), F.coalesce(train, F.lit(False))
    half = F.when(train, F.pmod(F.xxhash64(F.col(id_col), F.lit("held out")), F.lit(2))).otherwise(2).cast("int")
    sizes = df.select(F.octet_length(text).alias("bytes"), (F.regexp_count(text, F.lit(WORD)) + 1).alias("tokens"), half.alias("half"))
    size = sizes.agg(F.sum("bytes"), F.sum("tokens"), *[F.sum(F.expr(f"if(half = {k}, tokens, 0)")) for k in (0, 1)]).first()
    n_bytes, every, *tokens = [int(x or 0) for x in size]
    blocks = in_blocks(df, id_col, text, n_bytes, block_bytes, half.alias("half"))

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, half = Words(table.column("text")), np.asarray(table.column("half"))
        return words.keys, np.stack([words.counts(half == k) for k in (0, 1)], axis=1)

    answers = answer(ask(blocks, keys_of, part_bits(every)), 2)
    kind = blocks.schema["id"].dataType.simpleString()
    held = pa.list_(pa.struct([(name, pa.int64()) for name in ("bucket", "pair", "word", "n")]))

    def count(texts: pa.Table, answered: pa.Table) -> pa.Table:
        """The corpus-wide counts of every token and of its pair with the token before, in one row for each text."""
        n = texts.num_rows
        if not n:  # the parts' numbers of distinct words
            empty = pa.nulls(answered.num_rows)
            lists = [empty.cast(t) for t in (texts.schema.field("id").type, pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), held)]
            return pa.table([*lists, answered.column("words")], names=names)
        words, half = Words(texts.column("text")), np.asarray(texts.column("half"))
        totals = answers_in_order(answered, 2)
        pair, _, right = words.seen(totals.sum(axis=1))
        offsets = pa.array(np.concatenate([[0], np.cumsum(words.sizes)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(each[words.pair])) for each in (right, pair)]
        found = _held_out(words, half, totals, tokens)
        found = pa.ListArray.from_arrays(pa.array([0, *[len(found)] * n], pa.int32()), found)  # all in the first row
        return pa.table([texts.column("id"), pa.array(half < 2), *lists, found, pa.nulls(n, pa.int64())], names=names)

    names = ["id", "trained", "word", "pair", "held", "words"]
    counted = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, f"id {kind}, trained boolean, word array<bigint>, pair array<bigint>, held array<struct<bucket bigint, pair bigint, word bigint, n bigint>>, words bigint")
    counted = materialize(counted, "counts", compression="zstd")
    words = counted.agg(F.sum("words")).first()[0] or 0
    rows = counted.select(F.inline("held")).groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights(np.array(rows, dtype=np.float64).reshape(-1, 4), words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            right, pair = [np.asarray(batch.column(name).flatten()) for name in ("word", "pair")]
            left = np.roll(right, 1)  # every text ends in the mark that also stands before its first word
            shares = np.stack([pair / np.maximum(left, 1), right / max(sum(tokens), 1), np.full(len(pair), 1 / (words + 1))])
            n = np.asarray(pc.list_value_length(batch.column("word"))).astype(np.int64)
            total = lambda each: np.add.reduceat(each, np.cumsum(n) - n)
            base = total(np.log10(right + 1)) - n * np.log10(sum(tokens) + words + 1)
            columns = [pa.array(n), pa.array(total((right > 0).astype(np.int64))), pa.array(base), pa.array(total(np.log10((shares * weights[_bucket(left)].T).sum(axis=0))))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("trained"), *columns], names=["id", "trained", "n_tokens", "n_known", "base_score", "score"])

    scored = counted.where("words is null").select("id", "trained", "word", "pair").mapInArrow(score, f"id {kind}, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("id", "trained", "n_tokens", "n_known", F.lit(sum(tokens)).cast("long").alias("train_tokens"), F.lit(words).cast("long").alias("train_words"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a model of six sevenths of the documents, told apart by their id's CRC-32."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scored = score_texts(read_corpus(spark, folder), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "train_words")
