"""Packing tokenised documents into training sequences of bounded length.

Each piece of a document goes to the fullest open sequence that has room for it
(best fit).  Only a fixed number of sequences is open at a time; when another
is needed, the fullest closes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from accesslens.llm import bpe
from accesslens.llm.tables import stored

#: Sequences that are open at a time.
OPEN = 8192
#: Pieces that are packed together, on average.
GROUP_PIECES = 1 << 14


class OpenSequences:
    """The open sequences by free space; ``free`` has a bit for each amount of space that some have."""

    def __init__(self, size: int, most: int = OPEN):
        self.size, self.most = size, most
        self.free, self.open, self.opened = 0, 0, 0
        self.with_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        number = self.with_space[space].pop()
        if not self.with_space[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and where in it the piece begins."""
        roomy = self.free >> length
        if roomy:
            space = length + (roomy & -roomy).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            space, number = self.size, self.opened
            self.opened += 1
        if left := space - length:
            self.with_space[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.size - space


def token_pieces(
    docs: DataFrame, path: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """The tokens of each row of ``docs``, closed by ``end_id``, cut into pieces of at most ``size``.

    Returns the id, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (unsigned
    32-bit, little-endian).  ``path`` is a tokenizer's JSON file.  Null and empty
    texts are one piece that holds ``end_id`` alone; null ids and repeated rows are
    kept; other columns are ignored.
    """
    encode, _ = bpe.codec(docs.sparkSession, path)
    ids = F.concat(encode(F.col(text_col)), F.lit(end_id.to_bytes(4, "little")))
    # An empty text has no ids, and concat would make a null of a null.
    coded = docs.select(F.col(id_col), ids.alias("all"))
    last = F.floor((F.octet_length("all") / 4 - 1) / size).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(F.col("all"), i * 4 * size + 1, F.lit(4 * size))
    )
    pieces = coded.select(id_col, F.posexplode(cut).alias("piece", "ids"))
    return pieces.select(
        id_col,
        "piece",
        (F.col("piece").cast("long") * size).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def packed(pieces: DataFrame, size: int = 2048, most_open: int = OPEN) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes in sequences of at most ``size``.

    ``pieces`` has a column ``length`` from 1 to ``size`` and any others, which are
    kept.  The pieces of a sequence follow each other without gaps.  An empty
    table stays empty.

    Pieces are dealt at random to groups of about ``GROUP_PIECES``, whatever
    their ids, so no group depends on how often a document is repeated.  Within a
    group the longest come first, which leaves the short ones to fill the gaps.
    """
    rows = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.count() // GROUP_PIECES))
    dealt = rows.withColumn("__group", F.pmod(F.xxhash64("__row"), F.lit(groups)).cast("long"))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    names = pieces.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = None, None
        for batch in batches:
            placed = []
            for own, length in zip(batch["__group"].to_pylist(), batch["length"].to_pylist()):
                if own != group:
                    group, sequences = own, OpenSequences(size, most_open)
                number, offset = sequences.place(length)
                placed.append((number * groups + own, offset))
            columns = [*(batch[c] for c in names), *(pa.array([p[i] for p in placed], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    in_order = dealt.repartition(groups, "__group").sortWithinPartitions("__group", F.desc("length"), "__row")
    return in_order.mapInArrow(pack, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence of packed pieces, end to end: ``sequence_id``, ``length``, ``ids``."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    joined = F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
