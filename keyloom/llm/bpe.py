"""Byte-pair encoding and decoding with a vocabulary file of the ``tokenizers`` library.

A piece of text is a doubly linked list of symbols, and a priority queue holds
the possible merges by rank. Merging two symbols leaves queue entries behind that
name symbols of before; they are skipped when they come up. Tokens decode by
joining their vocabulary strings.

The vocabulary must be byte-level BPE without a normalizer, prefix space or
merge dropout.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from keyloom.llm.corpus import read_corpus, whole_text

# The split pattern of byte-level BPE: contractions, then runs of letters, digits,
# other marks and white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary strings.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """The path of ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairs:
    """Encoder and decoder for the vocabulary in ``definition``, the text of a tokenizer's JSON file."""

    def __init__(self, definition: str, remember: int = 500_000):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        pre = spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"] or model["dropout"] or model.get("ignore_merges"):
            raise ValueError("expected a byte-level BPE vocabulary without normalizer, prefix space or dropout")
        vocab = model["vocab"]
        as_byte = {c: b for b, c in enumerate(letters)}
        self.strings = {i: bytes(as_byte[c] for c in s) for s, i in vocab.items()}
        self.first = [vocab[c] for c in letters]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._names = {str(i): s for i, s in self.strings.items()}
        self._known = Remembered(lambda piece: ",".join(map(str, self.merge(piece.encode("utf-8", "surrogatepass")))), remember)

    def merge(self, piece: bytes) -> list[int]:
        """The tokens of one piece, merged in order of rank, leftmost first among equals."""
        symbol: list[int | None] = [self.first[b] for b in piece]
        size = len(symbol)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        merges = self.merges
        queue = [(*merges[pair], at, pair) for at, pair in enumerate(zip(symbol, symbol[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, merged, at, (left, right) = heapq.heappop(queue)
            gone = after[at]
            if symbol[at] != left or gone >= size or symbol[gone] != right:
                continue  # stale: one of the two symbols has been merged since
            symbol[at], symbol[gone] = merged, None
            after[at] = then = after[gone]
            if then < size:
                before[then] = at
                if (pair := (merged, symbol[then])) in merges:
                    heapq.heappush(queue, (*merges[pair], at, pair))
            if (prior := before[at]) >= 0 and (pair := (symbol[prior], merged)) in merges:
                heapq.heappush(queue, (*merges[pair], prior, pair))
        return [s for s in symbol if s is not None]

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text cut at special tokens: (part, whether it is a special token)."""
        if self._split is None or not any(s in text for s in self.special):
            yield text, False
        else:
            for k, part in enumerate(self._split.split(text)):
                if part:
                    yield part, k % 2 == 1

    def encode_text(self, text: str) -> str:
        """The token ids as decimal numbers joined by commas; empty for an empty text."""
        known = self._known
        return ",".join(str(self.special[p]) if special else ",".join(map(known.__getitem__, PIECE.findall(p))) for p, special in self.parts(text))

    def encode(self, text: str) -> list[int]:
        ids = self.encode_text(text)
        return list(map(int, ids.split(","))) if ids else []

    def decode_text(self, ids: str) -> str:
        """The text of ids joined by commas; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._names.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class Remembered(dict):
    """A function's results by argument; forgets all of them at ``limit``."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def read_definition(path: str | None) -> str:
    """The vocabulary file's text. It is read where the job is planned and travels with the tasks."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def pairs_of(definition: str) -> BytePairs:
    """The encoder for a vocabulary; a Python worker keeps it, and the pieces it knows, between tasks."""
    return BytePairs(definition)


def encode_texts(df: DataFrame, text_col: str = "text", vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """``df`` with ``token_ids array<int>``, the text's tokens; a null or empty text has none.

    With ``decoded``, the column of that name holds the text that the tokens give
    back. Input columns with these names are replaced. ``vocabulary`` is the path
    of the JSON file; without it `default_vocabulary` is used.
    """
    definition = read_definition(vocabulary)
    added = {"token_ids": ArrayType(IntegerType())} | ({"decoded": StringType()} if decoded else {})
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in added or c == text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pairs_of(definition)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):  # keeps few token lists at a time
                batch = whole.slice(start, 500)
                ids = [pairs.encode_text(t.as_py() or "") for t in batch.column(text_col)]
                columns = {c: batch.column(c) for c in batch.schema.names if c not in added}
                columns["token_ids"] = pa.array([np.fromstring(i, np.int32, sep=",") for i in ids], pa.list_(pa.int32()))
                if decoded:
                    columns["decoded"] = pa.array(map(pairs.decode_text, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    fields = [f for f in kept.schema.fields if f.name not in added]
    schema = StructType(fields + [StructField(c, t) for c, t in added.items()])
    return kept.mapInArrow(run, schema)


def decode_tokens(df: DataFrame, ids_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``df`` with ``decoded``, the text of the tokens in ``ids_col``; null counts as no tokens."""
    definition = read_definition(vocabulary)

    @F.pandas_udf("string")
    def texts(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = pairs_of(definition)
        for batch in ids:
            yield batch.map(lambda x: pairs.decode(x.tolist()))

    return df.withColumn("decoded", texts(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))


def round_trips(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` of every row: digests of its tokens and of their decoded text."""
    definition = read_definition(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pairs_of(definition)
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column(1):
                ids = pairs.encode_text(text.as_py())
                counts.append(ids.count(",") + 1 if ids else 0)
                digests.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode_text(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {df.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return round_trips(read_corpus(spark, folder)).withColumnRenamed("id", "doc_id")
