"""License notices in texts, also misspelt or slightly reworded ones.

A notice with at most ``k`` errors, cut into ``k + 1`` seeds, keeps at least one
seed unharmed. So the exact seeds locate candidates, and only around those does
bounded-error matching verify a notice and count its edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import read_corpus, whole_text

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further short notices: names of licenses and sentences that their texts open with.
NOTICES = PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mit licence": "mit",  # too short for an edit: "it license" is one away from the other spelling
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}

# A-Z to a-z; every other ASCII character that is neither letter nor digit to a blank.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Notice:
    """A notice to look for, with one edit allowed for every ``per_edit`` characters."""

    def __init__(self, phrase: str, label: str, per_edit: int = 12):
        self.phrase, self.label, self.edits = phrase, label, len(phrase) // per_edit
        cuts = [len(phrase) * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.seeds = [(phrase[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?e)(?<= )(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.edits}}}(?= )")

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """``(start, end, edits)`` of the notice in ``words``, which are parted and enclosed by single blanks."""
        spans: list[list[int]] = []
        for seed, offset in self.seeds:
            at = words.find(seed)
            while at >= 0:
                spans.append([max(at - offset - self.edits - 1, 0), at - offset + len(self.phrase) + self.edits + 1])
                at = words.find(seed, at + 1)
        spans.sort()
        done = 0
        for k, (a, b) in enumerate(spans):  # candidates that touch are searched as one
            if k + 1 < len(spans) and spans[k + 1][0] <= b:
                spans[k + 1] = [a, max(b, spans[k + 1][1])]
                continue
            # Latin-1 keeps one character a byte, so places stay byte places.
            for m in self.pattern.finditer(words[max(a, done) : b].decode("latin-1")):
                yield max(a, done) + m.start(), max(a, done) + m.end(), sum(m.fuzzy_counts)
            done = max(done, b - 1)


def places(words: bytes, phrase: str) -> list[int]:
    """Where the phrase's words stand consecutively."""
    found, wanted = [], f" {phrase} ".encode()
    at = words.find(wanted)
    while at >= 0:
        found.append(at)
        at = words.find(wanted, at + 1)
    return found


SPAN = pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()), ("score", pa.float64()), ("exact", pa.bool_())])


def find_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] | None = None) -> DataFrame:
    """``(id, n_words, spans)`` of every row.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and of
    characters beyond ASCII. Each span has its ``label``, first ``word`` (from 0),
    ``n_words``, ``edits``, a ``score`` of 1 less the share of edited characters,
    and whether it is ``exact``: a phrase of `PHRASES` word for word. A null or
    empty text has no words and no spans.
    """
    wanted = notices if notices is not None else NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(p, label) for p, label in wanted.items()]
        for batch in batches:
            counts, spans = [], []
            for text in batch.column(1):
                split = text.as_py().encode("utf-8", "surrogatepass").translate(PLAIN).split()
                words, found = b" %b " % b" ".join(split), []
                for n in known:
                    exact = set(places(words, n.phrase)) if n.phrase in PHRASES else set()
                    found += [(n.label, at, at + len(n.phrase) + 1, 0, 1.0, True) for at in exact]
                    if n.edits or n.phrase not in PHRASES:
                        found += [(n.label, a - 1, b, e, 1 - e / len(n.phrase), False) for a, b, e in n.find(words) if a - 1 not in exact]
                counts.append(len(split))
                found.sort(key=lambda s: s[1:3])
                blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if found else np.empty(0, np.int64)
                first, end = (np.searchsorted(blanks, [s[k] for s in found]) for k in (1, 2))
                rows = zip((s[0] for s in found), first.tolist(), (end - first).tolist(), *zip(*(s[3:] for s in found)))
                spans.append([dict(zip(("label", "word", "n_words", "edits", "score", "exact"), r)) for r in rows])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(SPAN))], names=["id", "n_words", "spans"])

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = df.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, spans array<struct<label string, word bigint, n_words bigint, edits int, score double, exact boolean>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names."""
    found = find_notices(read_corpus(spark, folder)).withColumn("exact", F.filter("spans", lambda s: s["exact"]))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        "spans",
    )
