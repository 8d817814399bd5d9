"""Shared plumbing: Arrow batches of texts, a bounded memo, stored results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.session import new_workspace

# Bytes of text worked on at a time inside a task; bounds its Python memory.
SLICE_BYTES = 1_000_000


def key_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key column and the text (NULL becomes empty) as ``_text``."""
    return docs.select(docs[key], F.coalesce(docs[text], F.lit("")).alias("_text"))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    start = total = 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        total += length
        if total >= size:
            yield batch.slice(start, row + 1 - start)
            start, total = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, key: str, text: str, outputs: list[T.StructField],
              compute: Callable[[list[str]], Iterable[pa.Array | list]]) -> DataFrame:
    """One output row per input row: the key, then the columns that ``compute``
    returns for a list of texts.  NULL texts count as empty."""
    rows = key_and_text(docs, key, text)
    schema = T.StructType([rows.schema[0], *outputs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, "_text"):
                columns = compute(part.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(c if isinstance(c, pa.Array) else pa.array(c, f.type)
                                       for c, f in zip(columns, list(arrow)[1:], strict=True))],
                    schema=arrow)

    return rows.mapInArrow(run, schema)


class Memo(dict):
    """Results for strings seen before; emptied when it holds ``limit`` entries,
    so that a worker's memory stays bounded on any vocabulary."""

    def __init__(self, compute: Callable[[str], object], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, unit: str):
        value = self.compute(unit)
        if len(self) >= self.limit:
            self.clear()
        self[unit] = value
        return value


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared working folder and read it back, which cuts
    its lineage: a lost executor costs no recomputation of earlier steps."""
    folder = new_workspace(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
