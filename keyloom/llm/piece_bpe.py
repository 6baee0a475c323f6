"""Byte-level BPE through a sentencepiece model that is written from a file of ranks.

A rank file lists byte strings with their ranks. Each becomes a piece of a BPE
model: its bytes are mapped to letters and its score is the negative rank, so
that sentencepiece merges in order of rank, leftmost first among equals. Text is
cut by the vocabulary's split pattern, each part is encoded alone, and tokens
decode by mapping the letters back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from keyloom.llm.bpe import PIECE, Remembered, byte_letters, default_vocabulary
from keyloom.llm.corpus import read_corpus, whole_text

# Field numbers of a sentencepiece model file, and the values used here.
PIECES, PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 1, 2, 3
TRAINER, MODEL_TYPE, UNKNOWN_ID, BEGIN_ID, END_ID, PAD_ID, UNKNOWN_PIECE = 2, 3, 40, 41, 42, 43, 45
NORMALIZER, NORMALIZER_NAME, DUMMY_PREFIX, FEWER_BLANKS, ESCAPE_BLANKS = 3, 1, 3, 4, 5
BPE, NORMAL, UNKNOWN = 2, 1, 2

# The piece that every model must have; no mapped byte is written like this.
NO_PIECE = "⁇"


def _varint(value: int) -> bytes:
    out, value = bytearray(), value % (1 << 64)
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | str | bytes) -> bytes:
    """One field of a protocol buffer message: an integer, a 32-bit float, or a text or message."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def read_ranks(lines: str) -> dict[bytes, int]:
    """The ranks in the text of a rank file: per line a byte string in Base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines.splitlines()))}


def model_of(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece number k is the k-th token by rank."""
    letters = byte_letters()
    pieces = [_field(PIECE_TEXT, "".join(letters[b] for b in token)) + _field(PIECE_SCORE, -float(rank)) + _field(PIECE_TYPE, NORMAL) for token, rank in sorted(ranks.items(), key=lambda r: r[1])]
    pieces.append(_field(PIECE_TEXT, NO_PIECE) + _field(PIECE_SCORE, 0.0) + _field(PIECE_TYPE, UNKNOWN))
    trainer = _field(MODEL_TYPE, BPE) + _field(UNKNOWN_ID, len(ranks)) + b"".join(_field(i, -1) for i in (BEGIN_ID, END_ID, PAD_ID)) + _field(UNKNOWN_PIECE, NO_PIECE)
    normalizer = _field(NORMALIZER_NAME, "identity") + b"".join(_field(i, 0) for i in (DUMMY_PREFIX, FEWER_BLANKS, ESCAPE_BLANKS))
    return b"".join(_field(PIECES, p) for p in pieces) + _field(TRAINER, trainer) + _field(NORMALIZER, normalizer)


class RankedPieces:
    """Encoder and decoder for the rank file with the text ``lines``.

    A part of text that is itself a token is that token, even where merging would
    not reach it.
    """

    def __init__(self, lines: str, remember: int = 500_000):
        ranks = read_ranks(lines)
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for {len(missing)} of the 256 single bytes")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._names = {str(rank): token for rank, token in self.tokens.items()}
        self._whole, self._by_rank = ranks, sorted(self.tokens)
        self._letters = dict(enumerate(byte_letters()))
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_of(ranks))
        self._known = Remembered(lambda part: ",".join(map(str, self.merge(part.encode("utf-8", "surrogatepass")))), remember)

    def merge(self, part: bytes) -> list[int]:
        """The tokens of one part."""
        if (whole := self._whole.get(part)) is not None:
            return [whole]
        mapped = part.decode("latin-1").translate(self._letters)
        return [self._by_rank[k] for k in self._model.encode(mapped)]

    def encode_text(self, text: str) -> str:
        """The token ids as decimal numbers joined by commas; empty for an empty text."""
        return ",".join(map(self._known.__getitem__, PIECE.findall(text)))

    def encode(self, text: str) -> list[int]:
        ids = self.encode_text(text)
        return list(map(int, ids.split(","))) if ids else []

    def decode_text(self, ids: str) -> bytes:
        """The bytes of ids joined by commas."""
        return b"".join(map(self._names.__getitem__, ids.split(","))) if ids else b""

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _read(vocabulary: str | None) -> str:
    """The rank file's text. It is read where the job is planned and travels with the tasks."""
    with open(vocabulary or default_vocabulary("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@lru_cache(maxsize=1)
def pieces_of(lines: str) -> RankedPieces:
    """The encoder for a rank file; a Python worker keeps it, and the parts it knows, between tasks."""
    return RankedPieces(lines)


def encode_texts(df: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``df`` with ``token_ids array<int>`` and ``decoded binary``, the bytes that the tokens give back.

    A null or empty text has no tokens and no bytes. Repeated rows each get theirs,
    an empty table stays empty, and input columns with these two names are
    replaced. ``vocabulary`` is the path of a rank file; without it the one for many
    languages in the folder that ``TOKENIZER_DIR`` names is used.
    """
    lines = _read(vocabulary)
    added = {"token_ids": ArrayType(IntegerType()), "decoded": BinaryType()}
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in added or c == text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(lines)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):  # keeps few token lists at a time
                batch = whole.slice(start, 500)
                ids = [pieces.encode(t.as_py() or "") for t in batch.column(text_col)]
                columns = {c: batch.column(c) for c in batch.schema.names if c not in added}
                columns["token_ids"], columns["decoded"] = pa.array(ids, pa.list_(pa.int32())), pa.array(map(pieces.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    fields = [f for f in kept.schema.fields if f.name not in added]
    return kept.mapInArrow(run, StructType(fields + [StructField(c, t) for c, t in added.items()]))


def round_trips(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` of every row: digests of its tokens and of their bytes.

    Null texts count as empty; repeated rows and ids are kept.
    """
    lines = _read(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(lines)
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column(1):
                ids = pieces.encode_text(text.as_py())
                counts.append(ids.count(",") + 1 if ids else 0)
                digests.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(pieces.decode_text(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {df.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by ranks and decoded again, as digests."""
    return round_trips(read_corpus(spark, folder)).withColumnRenamed("id", "doc_id")
