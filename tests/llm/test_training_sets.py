"""Importance resampling, hard negatives and packing against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm import hard_negatives, importance, packing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank string, weight int"


def _texts() -> list[str | None]:
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdeXYZéß09", k=rnd.randint(1, 6))) for _ in range(80)]
    texts: list[str | None] = [rnd.choice([" ", ", ", "--", "\n"]).join(rnd.choices(words, k=rnd.randint(1, 90))) for _ in range(80)]
    return [*texts, None, "", " .,", "one", "x" * 5000, "İI K \x85 a_b", texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with a null id, a repeated row and columns named like those of the results."""
    rows = [(i, t, "r", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2], rows[2], (None, rows[5][1], None, None)], DOCS).repartition(3).cache()


def _features(text, most_words=2):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_importance_equals_a_plain_computation(spark, docs):
    target = [*_texts()[10:30], None, "zzz new words"]
    rows = [(r.doc_id, *_features(r.text)) for r in docs.select("doc_id", "text").collect()]
    corpus, wanted = Counter(), Counter()
    for _, _, features in rows:
        corpus.update(features)
    for text in target:
        wanted.update(_features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in corpus}
    expected, long = [], []
    for i, n, features in rows:
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        draw = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected.append([i, len(features), weight, score, None])
        if n >= 20:
            long.append(expected[-1])
    long.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for k, row in enumerate(long[: len(long) * 25 // 100]):
        row[4] = k + 1
    target = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.importance_ranks(docs, target).drop("version").collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))
    drawn = importance.resampled_documents(docs, target)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in expected if r[4]}


def test_importance_of_empty_tables_and_longer_runs(spark, docs):
    nothing = docs.limit(0)
    assert importance.importance_ranks(nothing, docs.select("text")).count() == 0
    assert importance.importance_ranks(docs, nothing.select("text")).count() == docs.count()
    for text in _texts():
        n, buckets = importance.feature_buckets(text, most_words=3)
        assert (n, sorted(buckets.tolist())) == (_features(text)[0], sorted(_features(text, 3)[1]))


VECTORS = "vec_id long, embedding array<float>, label int, rank int"


def _vectors(n=400, size=10, seed=3):
    rnd = np.random.default_rng(seed)
    centres = rnd.standard_normal((4, size))
    rows = []
    for i in range(n):
        label = int(rnd.integers(4))
        vector = (0.4 * centres[label] + 0.3 * rnd.standard_normal(size)).astype(np.float32).tolist()
        rows.append((i, vector, (label + (i % 7 == 0)) % 4, 1))
    rows += [(n + k, rows[k % 5][1], k % 4, None) for k in range(12)]  # ties
    rows += [(900, None, 1, 1), (910, rows[0][1], None, 1), (920, [math.nan] * size, 1, 1), (930, [math.inf] * size, 1, 1)]
    return [*rows, (940, [None] * size, 1, 1), (950, rows[0][1][:4], 1, 1), (960, [], 2, 1), (None, rows[1][1], 1, 1)]


def _mined(rows, size=10):
    use = []
    for i, vector, label, _ in rows:
        if i is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            use.append((i, label, [math.floor(256 * x) for x in vector] + [0] * (size - len(vector))))
    found = []
    for i, label, vector in use:
        if i % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), j, other) for j, other, v in use if j != i)
        for score, positive, _ in [r for r in scored if r[2] == label][:5]:
            near = [(j, -s) for s, j, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found += [(i, positive, k + 1, j, -score, s) for k, (j, s) in enumerate(near)]
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)  # several blocks
    rows = _vectors()
    df = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(_mined(rows))
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 10, 64, 100])
def test_score_bounds_hold_and_exclude_rows(size):
    rnd = np.random.default_rng(size)
    anchors, rows = (np.floor(256 * rnd.standard_normal((n, size))) for n in (30, 500))
    rows[:30] = anchors
    turn = hard_negatives.rotation(size)
    codes = hard_negatives.Codes(rows, turn)
    low, high = hard_negatives.score_bounds(anchors, turn, codes.bits, codes.along, codes.rest)
    exact = anchors @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 2 * (np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1)).mean()


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(docs):
    path, size = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 64
    known = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, size)
    placed = packing.packed(pieces, size).cache()
    expected = Counter()
    for r in docs.select("doc_id", "text").collect():
        ids = [*known.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected.update((r.doc_id, k // size, k, tuple(ids[k : k + size])) for k in range(0, len(ids), size))
    rows = placed.collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == expected
    packed = defaultdict(list)
    for r in rows:
        packed[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for own in packed.values():
        own.sort()
        assert [o for o, _, _ in own] == [0, *itertools.accumulate(n for _, n, _ in own)][:-1] and sum(n for _, n, _ in own) <= size
    total = sum(r.length for r in rows)
    assert len(packed) <= 1.03 * total / size + 1
    texts = {r.sequence_id: (r.length, bytes(r.ids)) for r in packing.sequences(placed).collect()}
    assert texts == {k: (sum(n for _, n, _ in own), b"".join(i for _, _, i in own)) for k, own in packed.items()}
    assert packing.packed(packing.token_pieces(docs.limit(0), path)).count() == 0


@pytest.mark.parametrize("most", [1, 3, 100])
def test_pieces_go_to_the_fullest_open_sequence_with_room(most):
    rnd, sequences = random.Random(most), packing.OpenSequences(20, most)
    free: dict[int, int] = {}  # the open sequences
    for _ in range(2000):
        length = rnd.randint(1, 20)
        number, offset = sequences.place(length)
        room = [space for space in free.values() if space >= length]
        if room:
            assert free[number] == min(room) == 20 - offset
        else:
            assert offset == 0 and number not in free
            if len(free) == most:
                fullest = min(free.values())
                closed = [n for n, space in free.items() if space == fullest and n not in itertools.chain(*sequences.with_space.values())]
                free.pop(closed[0])
        free[number] = free.get(number, 20) - length
        if not free[number]:
            free.pop(number)
        assert sorted(free) == sorted(itertools.chain(*sequences.with_space.values()))
