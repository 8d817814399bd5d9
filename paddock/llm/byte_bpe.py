"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokens are found chunk by chunk.  A long text is cut into overlapping
chunks that separate tasks pre-tokenise.  Wherever two neighbours agree on a
boundary inside their overlap they agree from there on, because a match depends
only on the text after it; the chunks are stitched at that place and the pieces
are then encoded.  Decoding concatenates the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from paddock.llm.texts import Memo, key_and_text, map_texts, slices

# The split pattern that the rank files were made with.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
PRE_TOKEN = regex.compile(PATTERN)

CHUNK = 50_000    # characters of a chunk; longer texts are pre-tokenised in parallel
OVERLAP = 1_000   # characters that a chunk shares with the next one
EDGE = 8          # a boundary this close to a chunk's end may depend on what follows


class RankedPieces:
    """The rank file's vocabulary: ids of a pre-token, bytes of an id."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.bytes_of = pa.array([piece for piece, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.large_binary())
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        # A pre-token on its own is one match of the pattern again.
        self.ids = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens={}).encode_ordinary


@functools.cache
def _vocabulary(rank_file: str) -> tuple[RankedPieces, Memo]:
    vocabulary = RankedPieces(rank_file)
    return vocabulary, Memo(lambda piece: array("i", vocabulary.ids(piece)).tobytes())


def encode_pieces(pieces: list[list[str]], rank_file: str) -> pa.Array:
    """One list of ids for each list of pre-tokens."""
    known = _vocabulary(rank_file)[1]
    ids = [b"".join(map(known.__getitem__, text)) for text in pieces]
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def stitch(chunks: list[tuple[int, str, np.ndarray]]) -> list[str]:
    """Pre-tokens of a text from its chunks: start, characters and where the
    chunk's own pre-tokens end, all in order."""
    pieces: list[str] = []
    start, text, cuts = chunks[0]
    begin = start  # everything before it is in ``pieces``
    for next_start, next_text, next_cuts in [*chunks[1:], (None, "", None)]:
        stop = None
        if next_start is not None:
            sure = cuts[cuts <= start + len(text) - EDGE]
            shared = np.intersect1d(sure[sure >= begin], next_cuts)
            if not len(shared):  # one pre-token spans the overlap: look at both chunks together
                text = text[begin - start:next_start - start] + next_text
                start = begin
                cuts = start + pre_token_ends(text)
                continue
            stop = shared[0]
        ends = cuts[(cuts > begin) & (cuts <= stop)] if stop is not None else cuts[cuts > begin]
        for end in ends.tolist():
            pieces.append(text[begin - start:end - start])
            begin = end
        start, text, cuts = next_start, next_text, next_cuts
    return pieces


def pre_token_ends(text: str) -> np.ndarray:
    return np.fromiter((m.end() for m in PRE_TOKEN.finditer(text)), np.int64)


def _encode_long(rows: DataFrame, key: str, rank_file: str, chunk: int, overlap: int) -> DataFrame:
    """Encode texts longer than a chunk; equal rows are encoded once."""
    texts = rows.groupBy(key, "_text").agg(F.count("*").alias("_copies"))
    chunks = texts.select(
        key, "_copies", 
        F.sha2("_text", 256).alias("_digest"), "_text",
        F.explode(F.sequence(F.lit(0), F.length("_text") - 1, F.lit(chunk))).alias("_start"),
    ).withColumn("_text", F.substring("_text", F.col("_start") + 1, F.lit(chunk + overlap)))
    # One row per chunk, dealt out so that the chunks of a text are worked on in parallel.
    chunks = chunks.repartition("_digest", "_start")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                cuts = [start + pre_token_ends(text) for start, text in
                        zip(part.column("_start").to_pylist(), part.column("_text").to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cuts, pa.list_(pa.int64()))],
                                                 names=[*part.schema.names, "_cuts"])

    cut_chunks = chunks.mapInArrow(cut, T.StructType([*chunks.schema, T.StructField("_cuts", T.ArrayType(T.LongType()))]))
    schema = T.StructType([rows.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("_copies", T.LongType())])

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("_start")
        pieces = stitch(list(zip(group["_start"].to_pylist(), group["_text"].to_pylist(),
                                 map(np.array, group["_cuts"].to_pylist()))))
        return pa.table([group[key][:1], encode_pieces([pieces], rank_file), group["_copies"][:1]],
                        names=[key, "ids", "_copies"])

    encoded = cut_chunks.groupBy(key, "_digest").applyInArrow(join, schema)
    return encoded.select(key, "ids", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(key, "ids")


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``key`` and ``ids`` (array of int) per input row, without special tokens.

    NULL and empty texts give an empty array.  Repeated rows and repeated or NULL
    keys each give their own row.
    """
    rows = key_and_text(docs, key, text)
    short = map_texts(
        rows.where(F.length("_text") <= chunk), key, "_text",
        [T.StructField("ids", T.ArrayType(T.IntegerType()))],
        lambda texts: [encode_pieces([PRE_TOKEN.findall(t) for t in texts], rank_file)])
    return short.union(_encode_long(rows.where(F.length("_text") > chunk), key, rank_file, chunk, overlap))


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the raw bytes that the ids stand for.  Bytes, not text: an array cut
    anywhere still decodes.  NULL ids give NULL; an unknown id is an error."""
    schema = T.StructType([*(f for f in encoded.schema if f.name != output),
                           T.StructField(output, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _vocabulary(rank_file)[0].bytes_of
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                column = part.column(ids)
                flat = pieces.take(column.flatten())
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
                # The bytes of neighbouring ids already lie side by side.
                raw = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:][ends]
                known = pc.is_valid(column)
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(column), [None, pa.py_buffer(raw.tobytes()), flat.buffers()[2]])
                raw = pc.if_else(known, raw, pa.scalar(None, pa.large_binary())).cast(pa.binary())
                columns = {n: part.column(n) for n in part.schema.names} | {output: raw}
                yield pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in schema})

    return encoded.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    decoded = decode(encode(docs, rank_file), rank_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
