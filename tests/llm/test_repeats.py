"""Repeated passages, periodic runs and hard negatives against plain brute force, on small invented rows."""

import hashlib
import math
import random
import re
import struct

import numpy as np
import pytest

from martworks.llm import hard_negatives, periodic_runs, repeated_passages

RANDOM = random.Random(11)
WORDS = ["ba", "ké", "lo", "Mi", "nu"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n, vocabulary=WORDS):
    return " ".join(RANDOM.choice(vocabulary) + RANDOM.choice([" ", "", "\n", "\t "]) for _ in range(n))


ODD = [None, "", " \n\t", "one", " two  words ", "é", "a" * 400]


def left_by_hand(rows):
    """rows: (doc_id, text); returns the kept words of each row."""
    first, size = {}, repeated_passages.PASSAGE
    order = lambda doc: math.inf if doc is None else doc
    for doc, text in rows:
        own = words(text)
        for i in range(len(own) - size + 1):
            window = tuple(own[i : i + size])
            first[window] = min(order(doc), first.get(window, math.inf))
    kept = []
    for doc, text in rows:
        own = words(text)
        gone = {i + k for i in range(len(own) - size + 1) if first[tuple(own[i : i + size])] < order(doc) for k in range(size)}
        kept.append((doc, len(own), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return kept


@pytest.mark.parametrize("size", [repeated_passages.SLICE, 600])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_passages, "SLICE", size)
    monkeypatch.setattr(repeated_passages, "BUCKET", 2000)
    many = [a + b for a in "abcdefgh" for b in "ijklmnop"]
    passages = [prose(n, many) for n in (12, 13, 14, 20, 60)]
    texts = ODD + [" ".join(RANDOM.choice([prose(RANDOM.randint(0, 9), many), RANDOM.choice(passages)]) for _ in range(6)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, passages[4]), (None, "x " + prose(1) + passages[4]), (5, passages[3]), (5, passages[3])]
    RANDOM.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, slice int, size int").repartition(4)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted([(r.doc_id, r.n_words, r.kept) for r in found], key=lambda x: (x[0] is None, x[0] or 0, x)) == sorted(
        left_by_hand(rows), key=lambda x: (x[0] is None, x[0] or 0, x))
    assert sum(r.n_words - len(r.kept.split()) for r in found) == sum(s.length for r in found for s in r.removed) > 0


def runs_by_hand(own):
    found = []
    for period in range(1, len(own) // 4 + 1):
        start = 0
        while start < len(own):
            end = start + period
            while end < len(own) and own[end] == own[end - period]:
                end += 1
            length = end - start
            part = own[start:end]
            if length >= max(6, 4 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def test_runs_equal_brute_force(spark):
    texts = ODD + ["a " * 9, "a b " * 7 + "a", "x " + "a a b " * 4 + "c", "a b c d e f g " * 5 + "h"]
    for _ in range(300):
        part = prose(RANDOM.randint(1, 12), WORDS[: RANDOM.randint(1, 5)])
        texts.append(prose(RANDOM.randint(0, 9)) + " " + f"{part} " * RANDOM.randint(1, 9) + prose(RANDOM.randint(0, 9)))
    texts.append(" ".join(prose(700).split() * 5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(found) == len(report) == len(texts)
    for i, text in enumerate(texts):
        own = words(text)
        runs = runs_by_hand(own)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert ([tuple(r) for r in found[i].runs], found[i].collapsed, found[i].n_words) == (runs, kept, len(own)), text
        best = min(runs, key=lambda r: (-r[1] / r[2], r)) if runs else (None,) * 3
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(report[i])[:8] == (i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                        *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)))


def mined_by_hand(rows, is_anchor):
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, v, label in good:
        if is_anchor(a):
            score = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, w, other in good if b != a)
            for p, positive, _ in [s for s in score if s[2] == label][:5]:
                fits = [s for s in score if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
                found |= {(a, positive, k + 1, b, -p, -s) for k, (s, b, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("block", [hard_negatives.ANCHORS, 5])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    rows = [(i, [single(RANDOM.gauss(0.05, 0.2)) for _ in range(20)], RANDOM.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(40)]  # ties
    rows += [(400, None, 1), (401, [0.5] * 7, 1), (402, [], 2), (403, [None] + [0.1] * 19, 1), (404, [math.nan] * 20, 1),
             (405, [math.inf] * 20, 1), (406, rows[3][1], None), (407, [900.25, -1e6] * 10, 1), (None, rows[4][1], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    anchor = table["vec_id"] % 20 == 0
    found = hard_negatives.mine_hard_negatives(table.repartition(5), anchor)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == mined_by_hand(rows, lambda i: i % 20 == 0)
    assert hard_negatives.mine_hard_negatives(table, table["vec_id"] < 0).count() == 0


def test_look_up_equals_product():
    rng = np.random.default_rng(3)
    anchors, codes = rng.integers(-300, 300, (9, 24)), rng.integers(-5000, 70000, (31, 24))
    sums = hard_negatives.subset_sums(anchors, np.int64)
    assert (hard_negatives.look_up(sums, hard_negatives.bit_planes(codes)) == codes @ anchors.T).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for found in (repeated_passages.remove_repeated_passages(docs), periodic_runs.run_report(docs),
                  hard_negatives.mine_hard_negatives(vectors, vectors["vec_id"] % 100 == 0)):
        assert found.count() == 0
