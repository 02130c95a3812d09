"""Count the tokens of documents without keeping the tokens."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.texts import annotate

BATCH_BYTES = 1 << 18
KNOWN_PARTS = 400_000
KNOWN_LENGTH = 64  # longer parts rarely come again and would fill the memory

# Byte-level BPE starts a new word at a single blank between other characters, whatever stands around them.
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


def count_tokens(texts: list[str | None], tokenizer, known: dict[str, int], batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """Token counts of texts.

    Texts are cut where a word begins anyway, so their parts have as many
    tokens as the whole. Parts that aren't ``known`` yet are encoded in batches
    of about equal size in bytes, and short ones are kept there. A stretch
    without a blank is one part, however long.
    """
    parts = [_BOUNDARY.split(text) if text else [] for text in texts]
    new = sorted({part for of in parts for part in of}.difference(known))
    i = 0
    while i < len(new):
        j, size = i, 0
        while j < len(new) and (size < batch_bytes or j == i):
            size += len(new[j].encode())
            j += 1
        known.update(zip(new[i:j], map(len, tokenizer.encode_batch_fast(new[i:j], add_special_tokens=False))))
        i = j
    counts = np.array([sum(map(known.__getitem__, of)) for of in parts], np.int64)
    for part in new:
        if len(part) > KNOWN_LENGTH:
            del known[part]
    if len(known) > KNOWN_PARTS:
        known.clear()
    return counts


def token_counts(docs: DataFrame, tokenizer: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """How many tokens each whole document has.

    ``tokenizer`` is the content of a tokenizer's JSON file, of the byte-level
    BPE kind. Returns the struct ``row`` with the columns ``keep``, and
    ``n_tokens``. No tokens are added around a text; special tokens that a text
    spells out count as the tokenizer takes them. Null and empty texts have 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def begin():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_buffer(shared.value)
        encoder.no_truncation()
        encoder.no_padding()
        known: dict[str, int] = {}
        return lambda texts: [pa.array(count_tokens(texts.to_pylist(), encoder, known))]

    return annotate(docs, keep, text, begin, T.StructType([T.StructField("n_tokens", T.LongType())]))
