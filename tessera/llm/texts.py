"""Apply vectorised functions to whole text columns, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with about ``limit`` bytes of text each; a longer text stands alone."""
    total = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < batch.num_rows:
        before = total[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(total, before + limit, "right")))
        yield i, j
        i = j


def annotate(
    df: DataFrame,
    keep: list[str],
    text: str,
    begin: Callable[[], Callable[..., list[pa.Array]]],
    found: T.StructType,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Compute the columns ``found`` from the texts of ``df``.

    ``begin`` is called once in each task and returns the function that turns
    an array of texts, and arrays of the columns ``more``, into one array for
    each field of ``found``. The columns named in ``keep`` come back inside the
    struct ``row``, so they can't clash with the new ones.
    """
    kept = T.StructType([df.schema[name] for name in keep])
    names = ["row", *found.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = begin()
        for batch in batches:
            for i, j in slices(batch, batch.column(1)):
                row, *inputs = batch.slice(i, j - i).columns
                yield pa.RecordBatch.from_arrays([row, *compute(*inputs)], names)

    inputs = [F.col(f"`{name}`").alias(f"input_{k}") for k, name in enumerate((text, *more))]
    packed = df.select(F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"), *inputs)
    return packed.mapInArrow(run, T.StructType([T.StructField("row", kept, False), *found]))


def ragged(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """List array whose i-th list takes the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)
