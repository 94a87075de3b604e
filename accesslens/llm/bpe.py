"""Byte-pair encoding by an index of where each pair of symbols occurs.

The distinct words of a batch lie end to end in one list of symbols.  The
index maps each pair that can be merged to all its positions.  Active pairs
are merged in ascending rank: every merge visits only the positions of its
pair and moves the neighbouring pairs in the index.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import give_back_memory

#: Encoded pieces of text that a worker remembers from one batch to the next at most.
REMEMBERED = 300_000
#: Words that are merged together.
BATCH_WORDS = 1 << 16
#: Bytes of text whose new words are found and merged together.
LEARNT_BYTES = 4 << 20
#: Bytes of text, or of ids, that exist as Python objects at a time.
SLICE_BYTES = 1 << 20
#: Characters that str.split() takes for white space and Unicode does not.
_SPLIT_ONLY = "\x1c\x1d\x1e\x1f"
_SPACES = regex.compile(r"\p{White_Space}+")


def _folded(text: str) -> str:
    """Composed, lower-case text; unlike ``str.lower``, a sigma at the end of a word is like any other."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordBpe:
    """A tokenizer with word ends, from the text of its JSON description.

    Text is composed (NFC), white space folded and lower-cased, and cut into
    words by the description's pattern.  Special tokens in a text keep their ids.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        named = {i: token for token, i in (*vocab.items(), *special.items())}
        self.tokens = pa.array([named.get(i) for i in range(max(named) + 1)], pa.string())
        self.known = np.array([i in named for i in range(len(self.tokens))])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if len(made) < len(merges) or any(made.get(x, -1) >= rank for rank, m in enumerate(merges) for x in m):
            raise ValueError("merges must be listed in the order in which they were learnt")
        self.merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3)
        pairs = self.merges[:, 0] * len(self.tokens) + self.merges[:, 1]
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        letters = _byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters], np.int32)
        self.last = np.array([vocab.get(c + suffix, -1) for c in letters], np.int32)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(pattern)
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; -1 where they do not merge."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.rank_of[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and how many each has."""
        if len(words) > BATCH_WORDS:
            found = [self.encode_words(words[i : i + BATCH_WORDS]) for i in range(0, len(words), BATCH_WORDS)]
            return np.concatenate([ids for ids, _ in found]), np.concatenate([sizes for _, sizes in found])
        data = [w.encode("utf-8", "replace") for w in words]
        joined = np.frombuffer(b"".join(data), dtype=np.uint8)
        word = np.repeat(np.arange(len(data), dtype=np.int32), np.fromiter(map(len, data), np.int64, len(data)))
        ends = np.append(word[1:] != word[:-1], True)[: len(word)]
        symbols = np.where(ends, self.last[joined], self.inner[joined])
        word, symbols = word[symbols >= 0], symbols[symbols >= 0]
        if len(self.pairs):
            self._merge(symbols, word)
        word, symbols = word[symbols >= 0], symbols[symbols >= 0]
        return symbols.astype(np.uint32), np.bincount(word, minlength=len(data))

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> None:
        """Merge ``symbols`` in place; what a merge takes up becomes -1."""
        after, before = np.full((2, len(symbols)), -1, np.int32)
        followed = np.flatnonzero(word[1:] == word[:-1]).astype(np.int32)
        after[followed], before[followed + 1] = followed + 1, followed
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            """List positions, each with a symbol after it, under the rank of their pair."""
            ranks = self._ranks(symbols[positions], symbols[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for lo, hi in zip(cuts[:-1], cuts[1:]) if len(ranks) else ():
                rank = int(ranks[lo])
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(positions[lo:hi])

        enter(followed)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[(symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right:  # of overlapping pairs the first counts
                free, taken = [], -1
                for place in at.tolist():
                    if place != taken:
                        free.append(place)
                        taken = after[place]
                at = np.array(free, dtype=np.int32)
            gone = after[at]
            symbols[at], symbols[gone] = merged, -1
            follower = after[gone]
            after[at] = follower
            before[follower[follower >= 0]] = at[follower >= 0]
            enter(np.concatenate((at[follower >= 0], before[at][before[at] >= 0])))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each whole text, packed as unsigned 32-bit integers; none for null.

        What a worker holds depends on the texts encoded together, not on the length of ``texts``.
        """
        return pa.concat_arrays([pa.array([], pa.binary()), *chain.from_iterable(map(self._encode_part, _parts(texts, LEARNT_BYTES)))])

    def _encode_part(self, texts: pa.Array) -> list[pa.Array]:
        """Texts become rows of piece numbers first, so that the new words of all of them are merged together.

        Few texts at a time exist as Python objects.
        """
        rows = [self._pieces(part.to_pylist()) for part in _parts(texts, SLICE_BYTES)]
        # Each distinct piece is looked up once for all texts.
        coded = pa.concat_arrays([pa.array([], pa.string()), *(pieces.flatten() for pieces in rows)]).dictionary_encode()
        places = [pieces.offsets.to_numpy() - pieces.offsets[0].as_py() for pieces in rows]
        rows.clear()
        every, start = self._number(_strings(coded.dictionary))[coded.indices.to_numpy()], 0
        del coded
        give_back_memory()  # before the merges, which need the most
        self._learn()
        found = []
        for offsets in places:
            ids, ends = self._laid_out(every[start : start + offsets[-1]])
            start += offsets[-1]
            cuts = (4 * ends[offsets]).astype(np.int32)
            found.append(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(ids)]))
        if len(self.sizes) > REMEMBERED:
            self._keep(np.unique(every)[: REMEMBERED // 4])
        del every
        give_back_memory()
        return found

    def _forget(self) -> None:
        """Know no pieces but the special tokens, which are written with a space before them."""
        self.pieces = pa.array([f" {text}" for text in self.special], pa.string())
        self.ids = np.array([*self.special.values()], np.uint32)
        self.starts, self.sizes = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)

    def _keep(self, numbers: np.ndarray) -> None:
        """Forget all pieces but the special tokens and those with ``numbers``; common words soon come again."""
        numbers = np.union1d(np.arange(len(self.special)), numbers)
        self.ids, ends = self._laid_out(numbers)
        self.pieces = self.pieces.take(pa.array(numbers))
        self.starts, self.sizes = ends[:-1], np.diff(ends)

    def _number(self, pieces: list[str]) -> np.ndarray:
        """The place of each piece in ``self.pieces``, to which new ones are added.

        Each call hashes all of ``self.pieces``, so it is for many pieces at once.
        An Arrow array takes a fraction of the memory of as many Python strings.
        """
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.pieces)
        new, numbers = found.is_null(), found.fill_null(-1).to_numpy().copy()
        numbers[numbers < 0] = len(self.pieces) + np.arange(new.true_count)
        self.pieces = pa.concat_arrays([self.pieces, coded.dictionary.filter(new)])
        return numbers[coded.indices.to_numpy()]

    def _laid_out(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces, end to end, and where each piece begins and the last one ends."""
        sizes = self.sizes[numbers]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def _learn(self) -> None:
        """Find the ids of all pieces numbered since the last time, and of the words in them."""
        known = len(self.sizes)
        new = enumerate(_strings(self.pieces[known:]), known)
        cut = {i: ws for i, p in new if not p.isalpha() and (ws := self.word.findall(p)) != [p]}
        parts = self._number([*chain.from_iterable(cut.values())])
        lengths = np.fromiter(map(len, cut.values()), np.int64, len(cut))
        cut = np.fromiter(cut, np.int64, len(cut))
        self.starts, self.sizes = (np.append(a, np.zeros(len(self.pieces) - known, np.int64)) for a in (self.starts, self.sizes))
        words = np.setdiff1d(np.arange(known, len(self.pieces)), cut)
        self._add(words, *self.encode_words(_strings(self.pieces.take(pa.array(words)))))
        self._add(cut, *self._joined(parts, lengths))

    def _joined(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self._laid_out(parts)
        return ids, np.diff(ends[np.concatenate(([0], np.cumsum(lengths)))])

    def _add(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Note the ids, laid end to end, of numbered pieces."""
        self.starts[numbers], self.sizes[numbers] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.ids = np.append(self.ids, ids)

    def _pieces(self, texts: list[str | None]) -> pa.ListArray:
        """Of each text the special tokens, and runs without white space, which no word crosses."""
        plain, rare = [], {}
        for i, text in enumerate(texts):
            text = text or ""
            if any(c in text for c in _SPLIT_ONLY) or self.special_pattern and "<" in text and self.special_pattern.search(text):
                rare[i] = self._rare_pieces(text)
                text = ""
            plain.append(_folded(text))
        pieces = pc.utf8_split_whitespace(pa.array(plain, pa.string()))
        if rare:
            order = np.arange(len(plain))
            order[[*rare]] = np.arange(len(rare)) + len(plain)
            pieces = pa.concat_arrays([pieces, pa.array([*rare.values()], pieces.type)]).take(pa.array(order))
        return pieces

    def _rare_pieces(self, text: str) -> list[str]:
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found = []
        for k, part in enumerate(parts):
            found += [f" {part}"] if k % 2 else [p for p in _SPACES.sub(" ", _folded(part)).split(" ") if p]
        return found

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each row of ``ids``, with a space between; unknown ids are left out, null has none."""
        found = [pa.array([], pa.string())]
        for part in _parts(ids, SLICE_BYTES):
            ends = np.concatenate(([0], np.cumsum(pc.binary_length(part).fill_null(0).to_numpy()))) // 4
            numbers = np.frombuffer(b"".join(filter(None, part.to_pylist())), np.uint32)
            known = numbers < len(self.tokens)
            known[known] = self.known[numbers[known]]
            ends = np.concatenate(([0], np.cumsum(known)))[ends]
            rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.tokens.take(pa.array(numbers[known])))
            found.append(pc.binary_join(rows, " "))
        return pa.concat_arrays(found)


def _strings(rows: pa.Array) -> list[str]:
    """As ``to_pylist``, which makes each string by way of a scalar, several times as fast."""
    return rows.to_numpy(zero_copy_only=False).tolist()


def _parts(rows: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive parts of text or binary ``rows`` of about ``size`` bytes each, whole rows always."""
    ends, start = np.cumsum(pc.binary_length(rows).fill_null(0).to_numpy()), 0
    while start < len(rows):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size)) + 1
        yield rows[start:stop]
        start = stop


@cache
def _loaded(description: str) -> WordBpe:
    return WordBpe(description)


def codec(spark, path: str):
    """Column functions from text to packed ids and back; ``path`` is a tokenizer's JSON file.

    The driver reads the file (a few MB), and workers keep the tokenizer.
    """
    with open(path, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _loaded(source.value).encode(texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _loaded(source.value).decode(ids)

    return encode, decode


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encoded(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``ids`` (unsigned 32-bit, little-endian) and ``decoded``.

    Null and empty texts have no ids and decode to the empty text.
    """
    encode, decode = codec(docs.sparkSession, path)
    return docs.select(F.struct("*").alias("row"), encode(text_col).alias("ids")).withColumn("decoded", decode("ids"))
