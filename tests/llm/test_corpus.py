"""The corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm import bpe, chat, exact_dedup, fingerprints, hashing, jaccard_join, line_dedup, mixing, quality, queries, secrets, warc
from accesslens.llm.tables import stored
from accesslens.sources.storage import new_location

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, digest string, size int"


def made_up_texts() -> list[str | None]:
    """Invented texts: random words, near copies of some, and odd cases."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeghilmnorstu", k=rnd.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(60)]
    for k in range(40):
        copy = texts[k % 9].split()
        copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0].upper(), None, None, "", " \n\t", "one", "one", "two words", "é\x85ß \x0bA" * 3]


@pytest.fixture(scope="module")
def docs(spark):
    """A row per text, with null and repeated ids, a repeated row and columns with clashing names."""
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "x", "y", i) for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (None, rows[1][1], "s1", "x", "y", 0), (7, "another text with the id seven", "s1", "x", "y", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_brute_force(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    low = {}
    for g, r in zip(group, rows):
        if r.doc_id is not None:
            low[g] = min(low.get(g, r.doc_id), r.doc_id)
    expected = [(r.doc_id, len(s), low.get(g) if s else r.doc_id) for r, s, g in zip(rows, sets, group)]
    found = [tuple(r) for r in jaccard_join.jaccard_groups(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert jaccard_join.jaccard_groups(no_docs).count() == 0


def test_one_row_of_a_group_stays_whatever_its_id(spark):
    near, other = " ".join(f"word{i}" for i in range(60)), "an unrelated text with enough words of its own"
    rows = [(1, near), (2, f"{near} end"), (2, other), (None, "left alone but for its copy"), (None, "left alone but for its copy")]
    rows += [(3, "same id and words here"), (3, "same id and  words here"), (4, ""), (4, "")]
    found = jaccard_join.without_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in found) == sorted(
        [(1, near), (2, other), (0, rows[3][1]), (3, rows[5][1]), (4, ""), (4, "")]
    )


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies_even_where_digests_collide(docs, no_docs, digest):
    groups: dict[str, list] = {}
    for r in docs.select("doc_id", "text").collect():
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""), []).append(r.doc_id)
    expected = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        kept = ids.index(keep)
        expected += [(i, keep, len(ids), k == kept) for k, i in enumerate(ids)]
    found = exact_dedup.exact_duplicates(docs, digest=digest).drop("text_sha256").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_mix_meets_its_targets(docs, no_docs):
    rows = mixing.mix_sources(docs, block_words=50).select("row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    mixed = mixing.mixed_documents(docs, block_words=50)
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert mixed.columns == docs.columns and words == sum(r.taken for r in rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_an_archive_is_the_same_however_its_pages_are_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "WRITER_BYTES", 2_000)
    rows = [(i if i % 50 else None, f"http://site.example/{i}", f"page {i % 170} " * (i % 9)) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = []
    for name, stored in (("a", pages.repartition(7)), ("b", pages.orderBy("url").coalesce(2))):
        warc.write_archive(stored, str(tmp_path / name))
        archives.append({f.name: f.read_bytes() for f in (tmp_path / name).glob("*.warc.gz")})
        assert warc.read_archive(spark, str(tmp_path / name)).count() == 400
    assert archives[0] == archives[1] and len(archives[0]) > 5


def test_targets_share_again_what_a_source_cannot_take(spark):
    sources = spark.createDataFrame([("b", 100), ("a", 10), (None, 100)], "source string, source_size long")
    rows = mixing.source_targets(sources, [3, 1, 2], 120 / 210, 2).orderBy("number").collect()
    assert [(r.source, r.target) for r in rows] == [("a", 20.0), ("b", pytest.approx(100 / 3)), (None, pytest.approx(200 / 3))]
    empty = sources.withColumn("source_size", F.lit(0).cast("long"))
    assert {r.target for r in mixing.source_targets(empty, [3, 1, 2], 1.5, 2).collect()} == {0.0}


def test_a_mix_of_very_many_sources_meets_its_targets(spark):
    docs = spark.range(120_000).selectExpr("id AS doc_id", "concat('site', id) AS source", "repeat('w ', int(id % 5)) AS text")
    mixed = mixing.mix_sources(docs, block_words=50).select("row.source", "size", "target", "taken", "pieces").cache()
    assert mixed.count() == 120_000
    assert mixed.where("taken > 2 * size OR abs(taken - target) > 0.5").count() == 0
    total, wanted = mixed.agg(F.sum("target"), 1.5 * F.sum("size")).first()
    assert total == pytest.approx(wanted)
    assert mixed.select(F.explode("pieces.shard")).distinct().count() > 100


def test_permutations_reach_every_place_once():
    for size in (1, 2, 3, 64, 1000):
        orders = [[mixing._permuted(i, size, key) for i in range(size)] for key in (1, 2)]
        assert all(sorted(order) == list(range(size)) for order in orders)
    assert orders[0] != orders[1]


def test_splitting_tree_deals_every_block_once():
    tree = mixing.SplittingTree([13, 0, 40, 1], 6, seed=1)
    sizes = np.bincount([tree.shard(s, b) for s, q in enumerate([13, 0, 40, 1]) for b in range(q)], minlength=6)
    assert sizes.tolist() == [9] * 6


def test_tokens_equal_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    for r in bpe.encoded(docs, path).select("row.text", "ids", "decoded").collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, np.uint32).tolist() == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    own, rnd = bpe.WordBpe(open(path, encoding="utf-8").read()), random.Random(2)
    letters = "abETHE'sll  \t\x1c\x85İΣß①٣中👍!.<|endoftext|>é"
    texts = ["".join(rnd.choices(letters, k=30)) + "<|endoftext|>a" for _ in range(500)]
    texts += ["A <|ENDOFTEXT|> b", "<|endoftext|>", "  x\u3000y ", "..'s", None, "", "\x1c"]
    coded = own.encode(pa.array(texts))
    for text, ids, decoded in zip(texts, coded.to_pylist(), own.decode(coded).to_pylist()):
        expected = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, np.uint32).tolist() == expected
        assert decoded == known.decode(expected, skip_special_tokens=False)
    odd = pa.array([None, b"", np.array([320, 10**9, 320], np.uint32).tobytes()])
    assert own.decode(odd).to_pylist() == ["", "", known.decode([320, 320])]


def test_archive_round_trip(spark):
    rows = [(3, "u", "same"), (1, None, "same"), (1, "u", "same"), (2, "a b", None), (4, "v", "é"), (None, "w", "z"), (2**60 + 1, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_location(spark, "warc")
    warc.write_archive(pages, path, file_bytes=100)
    found = warc.read_archive(spark, path).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    expected = [
        (1, 4, "response", None), (1, 4, "revisit", 1), (3, 4, "revisit", 1), (2**60 + 1, 4, "revisit", 1),
        (2, 0, "response", None), (4, 2, "response", None), (None, 1, "response", None),
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_classifier_tells_held_out_rows_apart(spark):
    # Made-up prose, and the same with marks or capitals, which stands for low quality.
    rnd = random.Random(1)
    words = "the of and house river green walk talks under over stone light".split()
    rows = [(i, " ".join(rnd.choices(words, k=40)), 1) for i in range(200)]
    rows = [(i, t if i % 3 else re.sub(" ", "!! ", t.upper()), int(i % 3 > 0)) for i, t, _ in rows]
    df = spark.createDataFrame(rows, "id long, text string, label int")
    weights = quality.train(df.where("id < 100"))
    scored = quality.quality_scores(df.where("id >= 100"), weights).select("row.label", "score").collect()
    assert all((r.score >= quality.GOOD) == bool(r.label) for r in scored)
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(empty, weights).collect())


def test_only_whole_conversations_are_rendered(spark):
    # Made-up chat turns.
    said = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)]
    rows = [(c, t, *said[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [rows[0], (5, 0, "user", "hi"), (5, 1, "user", "other"), (None, 0, "user", "lost"), (6, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.chat_texts(turns).collect()}
    assert sorted(found) == [2, 5, 6] and found[2].copies == 2 and found[2].turns == 3
    assert found[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nother<|im_end|>\n"


def test_a_conversation_is_one_row_whatever_its_turn_numbers(spark):
    # Made-up chat turns: numbers on both sides of a part's end, a null one, a very long conversation and a prefix of it.
    rows = [(1, 1023, "user", "a"), (1, 1024, "user", "b"), (2, 0, "user", "c"), (2, None, "user", "d"), (2, -5, "user", "e")]
    rows += [(c, t, "user", str(t)) for c, n in ((3, 3000), (4, 2000)) for t in range(n)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.chat_texts(turns).collect()

    def text(said):
        return "".join(f"<|im_start|>user\n{s}<|im_end|>\n" for s in said)

    expected = [(1, 2, 1, text("ab")), (2, 3, 1, text("ecd")), (3, 3000, 1, text(range(3000)))]
    assert sorted(map(tuple, found)) == expected
    assert chat.chat_texts(turns.limit(0)).count() == 0


def test_similar_lines_stay_once(spark):
    line = "a long line about rivers and mountains that many pages repeat word for word every single time"
    rows = [(2, f"{line}\nunlike anything else here"), (1, f"first words\n\n{line}"), (3, line.replace("time", "day")), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(df).collect()}
    assert found == {1: f"first words\n\n{line}", 2: "unlike anything else here", 3: "", 4: None}


def test_lines_that_differ_within_a_word_both_stay(spark):
    # Made-up lines: each differs from the next beyond its first eight characters, or in its last word.
    lines = ["Chapter 1", "Chapter 2", "https://one.example/rivers", "https://two.example/mountains"]
    lines += ["\u6cb3\u6d41\u548c\u5c71\u8109\u5728\u8fd9\u91cc" + end for end in ("\u76f8\u9047\u6210\u4e3a\u98ce\u666f", "\u5206\u5f00\u6d41\u5411\u5927\u6d77")]
    df = spark.createDataFrame([*enumerate(lines), (9, lines[0])], "doc_id long, text string")
    found = {r.doc_id: r.dropped for r in line_dedup.line_duplicates(df).collect()}
    assert found == {i: [] for i in range(len(lines))} | {9: [0]}


def test_copies_of_a_line_are_signed_once(spark, monkeypatch):
    signed = []

    def counted(df, *args):
        signed.append(df.count())
        return fingerprints.one_permutation(df, *args)

    monkeypatch.setattr(line_dedup, "one_permutation", counted)
    df = spark.createDataFrame([(i, "All rights reserved" if i % 2 else "ALL RIGHTS RESERVED") for i in range(40)], "doc_id long, text string")
    assert line_dedup.line_duplicates(df).where("size(dropped) = 1").count() == 39
    assert signed == [1]


def test_only_lines_that_may_be_similar_are_stored(spark, monkeypatch):
    texts = []

    def counted(df, name):
        found = stored(df, name)
        texts.extend(r.line for r in found.select("line").collect()) if "line" in df.columns else None
        return found

    monkeypatch.setattr(line_dedup, "stored", counted)
    # Made-up lines: two alike, the others of random letters.
    rnd = random.Random(3)
    common = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=400))
    alike = [common + "x", common + "y"]
    lines = [*alike, *("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(30))]
    df = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.line_duplicates(df).collect() if r.dropped] == [1]
    assert sorted(texts) == sorted(alike)


def test_similar_lines_are_found_among_many_variants(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_SHINGLES", 4000)
    rnd = random.Random(8)

    def letters(n: int) -> str:
        return "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    # Made-up lines: all share their beginning, but only the two of a pair share enough.
    common, pairs = letters(150), 100
    lines = [common + own + letters(4) for own in (letters(18) for _ in range(pairs)) for _ in range(2)]
    df = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.line_duplicates(df).collect() if r.dropped}
    assert found == set(range(1, 2 * pairs, 2))


def test_fingerprints_estimate_similarity(spark):
    rnd = random.Random(4)
    texts = [" ".join(str(rnd.randrange(10**6)) for _ in range(n)) for n in (300, 300, 3, 0)] + [None]
    df = spark.createDataFrame([*enumerate(texts), (9, texts[0])], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprints(df).collect()}
    assert found[9].fingerprint == found[0].fingerprint and found[9].near_next == 0.0 and found[4].near_next == 1.0
    for i in (0, 1, 9):
        text, follower = found[i], {0: texts[0], 1: texts[0], 9: ""}[i]
        half = len(texts[i % 9]) // 2
        assert text.edited == texts[i % 9][: len(texts[i % 9]) - half] + follower[:half]
    assert 0.15 < found[1].near_edited < 0.55


def test_secrets_are_found_where_they_stand(spark):
    # Made-up credentials.
    texts = [
        "é password: abcdef and token=xyz, API-key",
        "AKIA" + "B7" * 9 + " then " + "0a" * 13,
        None,
        "plain words only and identifiers like some_function_name",
    ]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = secrets.secret_spans(df, secrets.train(secrets.labelled_strings(df)))
    found = {r.doc_id: r for r in found.select("row.doc_id", secrets.written(F.col("known")).alias("known"), "random").collect()}
    assert found[0].known == "assign:2:18" and found[1].known == "access:0:22,hex:28:54"
    assert found[2].known == "" and found[3].known == "" and found[3].random == []


def test_secrets_are_counted_by_kind_wherever_they_stand(spark, tmp_path):
    # Made-up credentials.
    hexadecimal, access = "0a" * 13, "AKIA" + "B7" * 9
    texts = [hexadecimal, f"{hexadecimal} {access} {access}", f"token = {hexadecimal}", f"{access} secret=abcdef", None]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_scan(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex").collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0, 1), (1, 0, 2, 1), (2, 1, 0, 1), (3, 1, 1, 0), (4, 0, 0, 0)]


def test_very_long_strings_are_scanned_in_time_and_empty_tables_too(spark):
    # A made-up string, far longer than any secret.
    text = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz_", k=200_000))
    labelled = spark.createDataFrame([("qzxjvkwq", 1), ("river_stone", 0), ("", 0), ("a", 1)], "string string, label int")
    ratios = secrets.train(labelled)
    df = spark.createDataFrame([(text,), (None,)], "text string")
    start = time.monotonic()
    found = secrets.secret_spans(df, ratios).collect()
    assert time.monotonic() - start < 30
    pairs = [secrets.LETTERS.index(a) * 41 + secrets.LETTERS.index(b) + 42 for a, b in zip(text, text[1:])]
    likelier = sum(ratios[p] for p in pairs) > np.log(secrets.ODDS)
    assert sorted(len(r.random) for r in found) == sorted([0, int(likelier)])
    assert secrets.secret_spans(df.limit(0), ratios).count() == 0


def test_random_letters_are_secrets_without_a_digit(spark):
    # Made-up strings: random letters are the secrets, joined words the ordinary identifiers.
    rnd = random.Random(5)
    words = ["account", "manager", "service", "connection", "internal", "response"]
    secret = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=16)) for _ in range(300)]
    plain = ["_".join(rnd.choices(words, k=3)) for _ in range(300)]
    labelled = spark.createDataFrame([(s, 1) for s in secret[1:]] + [(s, 0) for s in plain[1:]], "string string, label int")
    df = spark.createDataFrame([(f"use {secret[0]} for {plain[0]}",)], "text string")
    found = secrets.secret_spans(df, secrets.train(labelled)).first()
    assert [(s.start, s.end) for s in found.random] == [(4, 20)]


def test_scoring_holds_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(hashing, "SLICE_CHARS", 1 << 14)
    texts, weights = pa.array([f"{i} some words " * 300 for i in range(3000)]), np.zeros((1 << quality.SLOT_BITS) + 1, np.float32)
    quality.scores(texts[:20], weights)
    tracemalloc.start()
    assert len(quality.scores(texts, weights)) == 3000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts.nbytes / 4


def test_a_word_is_looked_up_once_for_texts_encoded_together(monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 64)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = bpe.WordBpe(file.read())
    looked_up, number = [], tokenizer._number
    monkeypatch.setattr(tokenizer, "_learn", lambda learn=tokenizer._learn: (looked_up.append(None), learn()))
    monkeypatch.setattr(tokenizer, "_number", lambda pieces: (looked_up.extend(pieces), number(pieces))[1])
    ids = tokenizer.encode(pa.array(["one two three", None, "", "three two one"] * 40)).to_pylist()
    assert len({*ids[::4]}) == len({*ids[3::4]}) == 1 and ids[0] != ids[3] and not ids[1] and not ids[2]
    assert sorted(looked_up[: looked_up.index(None)]) == ["", "one", "three", "two"]


def test_common_words_stay_known_when_others_are_forgotten(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        description = file.read()
    texts = [pa.array([f"one two, {a}{b} <|endoftext|>two", None, "", f"{b}{a}. one"]) for a in "abcdef" for b in "uvwxyz"]
    expected = [bpe.WordBpe(description).encode(t).to_pylist() for t in texts[:6]]
    monkeypatch.setattr(bpe, "REMEMBERED", 12)
    tokenizer, learnt = bpe.WordBpe(description), []
    encode = tokenizer.encode_words
    monkeypatch.setattr(tokenizer, "encode_words", lambda words: (learnt.extend(words), encode(words))[1])
    found = [tokenizer.encode(t).to_pylist() for t in texts]
    assert found[:6] == expected
    assert learnt.count("one") == 1 and len(tokenizer.pieces) == len(tokenizer.sizes) <= 12


def test_remembered_words_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = bpe.WordBpe(file.read())
    words = [f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(100_000, 140_000)]
    tracemalloc.start()
    ids = tokenizer.encode(pa.array([" ".join(words)]))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert tokenizer.decode(ids)[0].as_py().replace("</w>", "").replace(" ", "") == "".join(words)
    assert held < 50 * len(words)
