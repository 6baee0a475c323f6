"""Encoding, decoding and token counts against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from corpus_rows import odd_texts
from keyloom.llm import bpe, piece_bpe, token_counts

PARTS = [*"'''  \n\t\r\x0b\x1c\x85　​sstrevmlldxyzEé漢1½२!?.-_\U0001f600", "'s", "'re", "'ll", "<|endoftext|>", "<|", "   ", "the", "ing", " and", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def random_texts(n: int) -> list[str]:
    pick = random.Random(2)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randrange(200 if k % 40 == 0 else 12))) for k in range(n)]


def test_tokens_match_the_library(library):
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        definition = file.read()
    pairs, counter, texts = bpe.BytePairs(definition, remember=500), token_counts.TokenCounter(definition, remember=500), random_texts(4000)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [pairs.encode(t) for t in texts] == expected
    assert [pairs.decode(e) for e in expected] == texts
    assert counter.count(texts) == list(map(len, expected))


def test_new_pieces_are_counted_without_merging(library, monkeypatch):
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    monkeypatch.setattr(counter.pairs, "merge", None)
    texts = random_texts(500)
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_merging_for_merges_in_any_order():
    pick, orders = random.Random(6), set()
    for _ in range(60):
        vocab, merges, tokens = {c: i for i, c in enumerate(bpe.byte_letters())}, [], list("abc")
        for _ in range(pick.choice((4, 8, 25))):
            two = pick.choices(tokens, k=2)
            if two not in merges and len("".join(two)) < 9:
                merges.append(two)
                tokens.append("".join(two))
                vocab.setdefault(tokens[-1], len(vocab))
        model = {"type": "BPE", "vocab": vocab, "merges": merges, "dropout": None}
        pairs = bpe.BytePairs(json.dumps({"model": model, "pre_tokenizer": {"type": "ByteLevel"}, "normalizer": None, "added_tokens": []}))
        counter = token_counts.PieceCounter(pairs)
        orders.add(counter.in_order)
        pieces = ["".join(pick.choices("abc", k=pick.randrange(1, 14))).encode() for _ in range(200)]
        assert list(map(counter.count, pieces)) == [len(pairs.merge(p)) for p in pieces]
    assert orders == {False, True}


def test_other_vocabularies_are_refused():
    with open(bpe.default_vocabulary("word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        bpe.BytePairs(file.read())


def test_odd_rows(odd_docs, no_docs, library):
    expected = sorted((i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_texts())
    assert sorted((r.id or 0, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs).collect()) == expected
    encoded = bpe.encode_texts(odd_docs, decoded=True)
    assert set(encoded.columns) == {*odd_docs.columns, "token_ids", "decoded"}
    assert all(r.decoded == (r.text or "") for r in encoded.collect())
    assert all(r.decoded == (r.text or "") for r in bpe.decode_tokens(encoded.drop("decoded")).collect())
    assert sorted(r.n_tokens for r in bpe.round_trips(odd_docs).collect()) == sorted(e[2] for e in expected)
    for empty in (token_counts.count_tokens(no_docs), bpe.encode_texts(no_docs), bpe.round_trips(no_docs)):
        assert empty.count() == 0


@pytest.fixture(scope="module")
def ranked():
    """The tiktoken library's encoder for the ranks of many languages."""
    with open(bpe.default_vocabulary("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        lines = file.read()
    return lines, tiktoken.Encoding("ranked", pat_str=bpe.PIECE.pattern, mergeable_ranks=piece_bpe.read_ranks(lines), special_tokens={})


def test_ranked_tokens_match_the_library(ranked):
    pieces, texts = piece_bpe.RankedPieces(ranked[0], remember=500), random_texts(4000) + ["a" * 20_000, "é" * 9999]
    assert [pieces.encode(t) for t in texts] == [ranked[1].encode_ordinary(t) for t in texts]
    assert [pieces.decode(pieces.encode(t)).decode() for t in texts] == texts


def test_merging_needs_every_byte():
    with pytest.raises(ValueError):
        piece_bpe.RankedPieces("YQ== 0\nYg== 1")


def test_ranked_tokens_of_odd_rows(odd_docs, no_docs, ranked):
    expected = sorted((i or 0, ranked[1].encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_texts())
    encoded = piece_bpe.encode_texts(odd_docs)
    assert set(encoded.columns) == {*odd_docs.columns, "token_ids", "decoded"}
    assert sorted((r.doc_id or 0, r.token_ids, bytes(r.decoded)) for r in encoded.collect()) == expected
    digests = [(i, len(ids), *(hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), text))) for i, ids, text in expected]
    assert sorted((r.id or 0, *r[1:]) for r in piece_bpe.round_trips(odd_docs).collect()) == sorted(digests)
    assert piece_bpe.encode_texts(no_docs).count() == 0 == piece_bpe.round_trips(no_docs).count()
