"""Work on Arrow batches of pages with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def parsed_pages(batches: Iterator[pa.RecordBatch], parse: Callable[[str], object], name: str, found: pa.DataType) -> Iterator[pa.RecordBatch]:
    """(page, ``name``) with what ``parse`` finds in each page's html, empty for none.

    About ``SLICE_BYTES`` of html are Python objects at a time, however large
    the batches are; a longer page stands alone.
    """
    for batch in batches:
        page, html = batch.column("page"), batch.column("html")
        total = np.cumsum(pc.fill_null(pc.binary_length(html), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        i = 0
        while i < batch.num_rows:
            before = total[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            values = [parse(text.as_py() or "") for text in html.slice(i, j - i)]
            yield pa.RecordBatch.from_arrays([page.slice(i, j - i), pa.array(values, found)], names=["page", name])
            i = j
