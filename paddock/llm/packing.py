"""Packing of tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  Pieces are placed by the
sum-of-squares rule: among the open sequences and a new one, take the one that
leaves the squared counts of open sequences per residual gap smallest.  That
keeps many different gaps open, so that later pieces find exact fits.

Tokenising sends only piece lengths and checksums on, never texts or ids.
Pieces are then dealt evenly, in a mixed order, to tasks of a fixed size that
pack independently.  Each leaves only its last few sequences partly empty.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.llm.texts import Memo, key_and_text, slices, stored

GROUP = 100_000  # pieces that one task packs

# Byte-level vocabularies write the bytes without a visible Latin-1 character as
# the letters from U+0100 on.
BYTE_LETTERS = dict(zip(
    [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)], range(256, 512)))


@functools.cache
def _known_words(tokenizer_file: str) -> Memo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(word: str) -> bytes:
        # Signs after a letter are a token run of their own, so that a word shares
        # one encoding with and without them.  In normal form a letter may end in a mark,
        # which the signs would join.
        bare = word.rstrip("!.,|*#$%&")
        if bare != word and bare and normalize("NFC", bare).lower()[-1].isalnum():
            return known[bare] + known[word[len(bare):]]
        if word.isalpha() and max(word) < "\u0130":
            # Letters alone are one pre-token, and these have no other normal form than
            # lower case: call the model itself.
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            return array("I", [t.id for t in tokenizer.model.tokenize(word)]).tobytes()
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    known = Memo(encode)
    return known


def token_ids(text: str, tokenizer_file: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit numbers, without added tokens.

    For lower-casing tokenisers that drop white space: words are encoded on their
    own, each distinct one once.
    """
    return b"".join(map(_known_words(tokenizer_file).__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece.

    Each document's ids end with ``end_id``, so a NULL or empty text gives one
    piece of one id.
    """
    rows = key_and_text(docs, key, text)
    schema = T.StructType([
        rows.schema[0], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, "_text"):
                found = []
                for row, text in enumerate(part.column("_text").to_pylist()):
                    ids = token_ids(text, tokenizer_file) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                        cut = ids[at:at + 4 * limit]
                        found.append((row, piece, at // 4, len(cut) // 4, crc32(cut)))
                row, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), *map(pa.array, columns)],
                    names=arrow.names).cast(arrow)

    return rows.mapInArrow(run, schema)


def place(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; the better of two orders.

    Lengths taken as they come keep the gaps varied, with the smallest fifth last,
    longest first, to fill what is left.  Few lengths fit better longest first.
    """
    descending = np.argsort(-lengths, kind="stable")
    small = lengths[descending] <= np.quantile(lengths, 0.2)
    mixed = np.r_[np.sort(descending[~small]), descending[small]]
    return min((_place(lengths, limit, order) for order in (mixed, descending)), key=lambda found: found[0].max())


def _place(lengths: np.ndarray, limit: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = np.zeros(limit + 1, np.int64)     # open sequences by gap; gap 0 is closed
    bins: list[list[int]] = [[] for _ in range(limit + 1)]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    opened = 0
    for i in order.tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum of squares by
        # 2 * (count[g - size] - count[g] + 1); closing one or opening one is cheaper.
        change = count[:limit + 1 - size] - count[size:] + 1
        change = np.where(count[size:] > 0, 2 * change, np.iinfo(np.int64).max)
        if count[size]:
            change[0] = 1 - 2 * count[size]
        best = int(change.argmin())
        new = 2 * count[limit - size] + 1 if size < limit else 0
        if new < change[best] or not count[best + size]:
            gap, into = limit, opened
            opened += 1
        else:
            gap, into = best + size, bins[best + size].pop()
            count[gap] -= 1
        sequence[i], offset[i] = into, limit - gap
        if gap > size:
            count[gap - size] += 1
            bins[gap - size].append(into)
    return sequence, offset


def pack(pieces: DataFrame, limit: int, length: str = "length", group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: pieces of up to ``limit`` tokens go side by
    side, without gaps, into as few sequences as the rule finds.

    Every input row is placed, repeated rows too.  A length outside 1 to ``limit`` is
    an error.  Sequence numbers are unique but not consecutive.
    """
    own = ["sequence_id", "offset"]
    pieces = stored(pieces.drop(*own), "pieces")  # counted first, then packed
    tasks = max(1, -(-pieces.count() // group))
    schema = T.StructType([*pieces.schema, *(T.StructField(n, T.LongType()) for n in own)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        lengths = table[length].to_numpy()
        if lengths.min() < 1 or lengths.max() > limit:
            raise ValueError(f"piece lengths must lie between 1 and {limit}")
        sequence, offset = place(lengths, limit)
        sequence += TaskContext.get().partitionId() << 32
        table = table.append_column(own[0], pa.array(sequence)).append_column(own[1], pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    return pieces.repartition(tasks).mapInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str, limit: int, end_id: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece."""
    return pack(token_pieces(docs, tokenizer_file, limit, end_id, key, text), limit)
