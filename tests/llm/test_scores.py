"""Rules, classifier, licenses, mixing and language-model scores against brute force or held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_rows import frame, odd_texts, words
from keyloom.llm import license_scan, lm_scoring, quality_classifier, quality_rules, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(found[k : k + 5]) for k in range(len(found) - 4))
    covered = {k + j for k in range(len(found) - 4) if windows[tuple(found[k : k + 5])] > 1 for j in range(5)}
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len({*lines}), len(covered)


def test_text_counts_match_brute_force(spark):
    rows = odd_texts() + [(20, "a b c d e f a b c d e"), (21, "x x x x x x x"), (22, "l1\nl1\n \n \nl1\r\n#|"), (23, "one two three four one two three four one two")]
    measured = quality_rules.measure(frame(spark, rows)).collect()
    expected = Counter((i, *brute_counts(t)) for i, t in rows)
    assert Counter((r.row.doc_id, *[r[c] for c in quality_rules.COUNTS]) for r in measured) == expected


def good_and_bad(spark, start: int, n: int):
    """Made-up texts: every third is bad, half of those for its symbols and half for its short words."""
    rows = []
    for k in range(start, start + n):
        text = words(k, 30)
        rows.append((k, text if k % 3 else text.replace(" ", " ## ") if k % 2 else re.sub(r"\w+", lambda m: m[0][:2], text)))
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 == 0 and k % 2)) for k in range(start, start + n)], "doc_id bigint, quality int, toxic int")
    return frame(spark, rows), labels


def test_rules_learn_both_faults_and_keep_good_texts(spark, no_docs):
    train, labels = good_and_bad(spark, 0, 300)
    judged = quality_rules.judge(quality_rules.measure(train), labels)
    assert {(r.row.doc_id % 3 > 0, r.kept) for r in judged.collect()} == {(True, True), (False, False)}
    kept = quality_rules.keep_good(train, labels)
    assert kept.columns == train.columns and kept.count() == 200
    assert quality_rules.keep_good(no_docs, labels).count() == 0


def test_rules_without_labels_only_apply_the_base(odd_docs, spark):
    none = spark.createDataFrame([(1, None), (None, 0)], "doc_id bigint, quality int")
    judged = quality_rules.judge(quality_rules.measure(odd_docs), none)
    assert judged.where("kept = base_failed").count() == 0


def test_rule_list_is_ordered(spark):
    rules = [(quality_rules.Condition("a", True, 1.0),), (quality_rules.Condition("a", True, 0.0), quality_rules.Condition("b", False, 2.0))]
    rows = spark.createDataFrame([(2.0, 0.0), (0.5, 2.0), (0.5, 3.0), (None, None)], "a double, b double")
    assert [r[0] for r in rows.select(quality_rules.rule_number(rules)).collect()] == [1, 2, None, None]


def test_classifier_orders_held_out_grades(spark, no_docs, odd_docs):
    train, labels = good_and_bad(spark, 0, 600)
    model = quality_classifier.learn_grades(train, labels.withColumn("grade", quality_classifier.safety_grade()), 3)
    assert model.thresholds[0] < model.thresholds[1]
    test, _ = good_and_bad(spark, 600, 300)
    means = defaultdict(list)
    for r in quality_classifier.grade_texts(test, model).collect():
        assert 1 >= r.tails[0] >= r.tails[1] >= 0 and math.isclose(sum(r.tails), r.expected_grade)
        means[0 if r.id % 3 == 0 and r.id % 2 else 1 if r.id % 3 == 0 else 2].append(r.expected_grade)
    assert max(means[0]) < min(means[2]) and sum(means[0]) / len(means[0]) < sum(means[1]) / len(means[1]) < sum(means[2]) / len(means[2])
    assert quality_classifier.grade_texts(odd_docs, model).count() == odd_docs.count()
    unrated = quality_classifier.learn_grades(no_docs, labels.withColumn("grade", F.lit(0)), 3)
    assert unrated.tails(quality_classifier.features("")).tolist() == [0.5, 0.5]


def test_licenses_exact_and_with_errors(spark, odd_docs, no_docs):
    # Notices made up for the test, some deliberately misspelt.
    rows = [
        (1, "Under the GNU General  Public-License, v3. MIT License!"),
        (2, "gnu genral public licence applies"),
        (3, "Mozila Public License"),
        (4, "commit license and the apache licenses"),
        (5, "CC BY-SA, cc by; Apache License apache license"),
        (6, "permission is hereby granted, free of charge, to any person obtaning a copy"),
        (7, "general public meeting about a license for the public house"),
        (8, "MIT Licence; it license, it licence"),
        (9, "apache licence apache license"),
    ]
    found = {r.id: r for r in license_scan.find_notices(frame(spark, rows)).collect()}
    spans = {i: [(s.label, s.word, s.exact) for s in r.spans] for i, r in found.items()}
    assert spans[1] == [("gpl", 2, True), ("mit", 7, True)]
    assert spans[2] == [("gpl", 0, False)] and found[2].spans[0].edits == 2 and 0.9 < found[2].spans[0].score < 1
    assert spans[3] == [("mpl", 0, False)] and spans[6] == [("mit", 0, False)] and spans[7] == []
    assert spans[8] == [("mit", 0, False)] and spans[9] == [("apache", 0, False), ("apache", 2, True)]
    assert [s for s in spans[4] if s[2]] == []
    assert [s for s in spans[5] if s[2]] == [("cc-by", 0, True), ("cc-by", 3, True), ("apache", 5, True), ("apache", 7, True)]
    assert {r.id: r.n_words for r in license_scan.find_notices(odd_docs).collect()}[4] == 0
    assert license_scan.find_notices(no_docs).count() == 0


def brute_places(text: str) -> tuple[int, list[tuple[int, str]]]:
    """The number of words and every place of a base phrase, word for word."""
    split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    phrases = [(p.split(), label) for p, label in license_scan.PHRASES.items()]
    return len(split), sorted((k, label) for k in range(len(split)) for p, label in phrases if split[k : k + len(p)] == p)


def test_base_places_match_brute_force(spark):
    pick = random.Random(8)
    parts = "apache license licence mit cc by CC-BY GNU general public é MIT,License x9 apache\tlicense".split(" ")
    texts = {k: " ".join(pick.choice(parts) for _ in range(pick.randrange(60))) for k in range(300)} | {900: "apache license " * 20_000}
    found = {r.id: (r.n_words, sorted((s.word, s.label) for s in r.spans if s.exact)) for r in license_scan.find_notices(frame(spark, list(texts.items()))).collect()}
    assert found == {k: brute_places(t) for k, t in texts.items()}


def test_seeds_find_every_notice_within_the_bound():
    pick, notice = random.Random(3), license_scan.Notice("mozilla public license", "mpl", per_edit=7)
    for _ in range(300):
        text = list(notice.phrase)
        for _ in range(notice.edits):
            k = pick.randrange(1, len(text) - 1)
            text[k : k + pick.randrange(2)] = pick.choice(["", "x", "q"])
        assert list(notice.find(f" see {''.join(text)} here ".encode())), "".join(text)


def test_mix_meets_targets_and_limits(spark, odd_docs, no_docs):
    rows = [(k, words(k, 5 + k * 7 % 90)) for k in range(400)]
    docs = frame(spark, rows, "aaaaaabc")
    placed = source_mixing.lay_out(docs).cache()
    mix = source_mixing.mix_sources(placed, block_words=16, slots_per_shard=64)
    taken = mix.groupBy("source_no").agg(F.sum("n_words").alias("taken"))
    sources = placed.select("source_no", "source_size", "target").distinct().join(taken, "source_no", "left").collect()
    assert all(abs(r.taken - r.target) <= 0.5 and r.target <= 3 * r.source_size + 1e-9 for r in sources)
    assert math.isclose(sum(r.target for r in sources), sum(r.source_size for r in sources))
    assert mix.groupBy("id").agg((F.sum("n_words") <= 3 * F.first("size")).alias("ok")).where("not ok").count() == 0
    assert mix.select("shard").distinct().count() > 1
    assert sorted(mix.collect()) == sorted(source_mixing.mix_sources(source_mixing.lay_out(docs.repartition(5)), block_words=16, slots_per_shard=64).collect())
    mixed = source_mixing.mixed_documents(docs, block_words=16)
    texts = dict(rows)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert r.text == texts[r.doc_id] or set(r.text.split()) <= set(texts[r.doc_id].split())
    assert source_mixing.mixed_documents(no_docs).count() == 0
    assert source_mixing.lay_out(odd_docs).count() == odd_docs.count()


def test_blocks_are_permuted(spark):
    sizes = spark.createDataFrame([(n,) for n in (1, 2, 10, 50, 99, 1000)], "size bigint").withColumn("slot", F.explode(F.expr("sequence(0L, size - 1)")))
    moved = {}
    for r in sizes.select("size", "slot", source_mixing.permuted("slot", "size", F.lit(3), "size").alias("block")).orderBy("size", "slot").collect():
        moved.setdefault(r["size"], []).append(r.block)
    for n, blocks in moved.items():
        assert sorted(blocks) == list(range(n))
        if n > 2:
            steps = Counter((b - a) % n for a, b in zip(blocks, blocks[1:]))
            assert max(steps.values()) < max(4, n // 5)


def test_targets_reshare_what_a_source_cannot_take(spark):
    sizes = {"a": 1000, "b": 10, "c": 5, "é": 300, None: 0}
    parts = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, words bigint")
    weights, left, targets = dict(zip(["a", "b", "c", "é", None], [1, 2, 3, 1, 2])), sum(sizes.values()), {}
    while True:  # cap, reshare, until none is above its limit
        free = [s for s in sizes if s not in targets]
        share = (left - sum(targets.values())) / sum(weights[s] for s in free)
        over = [s for s in free if share * weights[s] > 3 * sizes[s]]
        if not over:
            targets |= {s: share * weights[s] for s in free}
            break
        targets |= {s: 3 * sizes[s] for s in over}
    found = {r.source: r.target for r in source_mixing.source_targets(parts).collect()}
    assert found == pytest.approx(targets)


def test_scores_match_brute_force(spark, odd_docs, no_docs):
    rows = odd_texts()
    lower = lambda t: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(t or "")] + [None]
    counts = Counter(w for i, t in rows if i is not None and i % 3 for w in lower(t))
    n, v = sum(counts.values()), len(counts)
    found = lm_scoring.score_texts(odd_docs, F.col("doc_id") % 3 > 0, block_bytes=20_000).collect()
    base = lambda t: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in lower(t))
    expected = sorted((i or 0, len(lower(t)), sum(counts[w] > 0 for w in lower(t)), round(base(t), 6)) for i, t in rows)
    assert sorted((r.id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert {(r.train_tokens, r.train_words) for r in found} == {(n, v)}
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert lm_scoring.score_texts(no_docs, F.lit(True)).count() == 0


def test_scores_beat_single_words_on_held_out_texts(spark):
    pick, texts = random.Random(1), []
    for k in range(400):  # every word mostly fixes the next
        at, text = pick.randrange(50), []
        for _ in range(40):
            text.append(f"w{at}")
            at = (at * 7 + 1) % 50 if pick.random() < 0.8 else pick.randrange(50)
        texts.append((k, " ".join(text)))
    found = lm_scoring.score_texts(frame(spark, texts), F.col("doc_id") < 300).where("not trained").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.7 * found[1]


def test_weights_are_learned_on_all_training_texts(spark):
    # Made-up texts: every word mostly fixes the next, and some words are only in one text.
    pick, rows = random.Random(2), []
    for k in range(120):
        at, text = pick.randrange(30), []
        for _ in range(40):
            text.append(f"w{at}" if pick.random() < 0.9 else f"{pick.choice('Éé')}{pick.randrange(3000)}")
            at = (at * 7 + 1) % 30 if pick.random() < 0.8 else pick.randrange(30)
        rows.append((k, text + [None]))
    docs = frame(spark, [(k, " ".join(t[:-1])) for k, t in rows])
    halves = dict(docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(2))).where("doc_id < 90").collect())

    def counts(ids):
        texts = [t for k, t in rows if k in ids]
        return Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t))

    everything = counts(halves)
    distinct = len(everything[0])

    def estimates(model, text):
        for a, b in zip([None, *text], text):
            yield model[0][a].bit_length(), (model[1][a, b] / max(model[0][a], 1), model[0][b] / sum(model[0].values()), 1 / (distinct + 1))

    held = defaultdict(list)
    for own in 0, 1:
        model = counts({k for k, h in halves.items() if h != own})
        for k, t in rows:
            if halves.get(k) == own:
                for bucket, shares in estimates(model, t):
                    held[bucket].append(shares)
    weights = {}
    for bucket in range(20):
        mix = [1 / 3] * 3
        for _ in range(40 if held[bucket] else 0):
            parts = [[m * s / sum(map(math.prod, zip(mix, shares))) for m, s in zip(mix, shares)] for shares in held[bucket]]
            mix = [sum(p) / len(parts) for p in zip(*parts)]
        weights[bucket] = mix if held[bucket] else weights[bucket - 1]
    expected = {k: sum(math.log10(sum(map(math.prod, zip(weights[b], s)))) for b, s in estimates(everything, t)) for k, t in rows}
    found = {r.id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < 90, block_bytes=4_000).collect()}
    assert found == pytest.approx(expected, rel=2e-3)


def test_word_pairs_count_on_small_tables(spark):
    texts = [(k, "one two three four five six") for k in range(4)] + [(8, "one two three four five six"), (9, "six four two five three one")]
    found = {r.id: r.score for r in lm_scoring.score_texts(frame(spark, texts), F.col("doc_id") < 4).collect()}
    assert found[8] > found[9] + 1


def test_even_share_rests_on_the_exact_number_of_words(spark):
    def score(first: str, second: str) -> float:  # made-up words, each in one training text
        texts = [(k, " ".join(f"{w}{k * 50 + j}" for j in range(50) for w in (first, second))) for k in range(20)]
        return lm_scoring.score_texts(frame(spark, [*texts, (99, "unseen words only")]), F.col("doc_id") < 20).where("id = 99").first().score

    assert score("É", "é") == pytest.approx(score("a", "b"), rel=1e-9)
