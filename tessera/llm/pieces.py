"""Encode documents into the pieces of a SentencePiece model, with the next best segmentations.

A text is a lattice of pieces. A forward Viterbi pass gives the best score of
every prefix. These scores are exact estimates for an A* search from the end
backwards, which so meets whole segmentations in the order of their scores. No
piece runs from one word into the next, so words are searched one by one and
their results are kept for when they come again.
"""

from __future__ import annotations

import heapq
import math
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import annotate

SEGMENTATIONS = 4
CACHED_WORDS = 400_000
CACHED_LENGTH = 48
CACHED_OPTIONS = 20_000
BLANK = "▁"  # stands for a blank in pieces
UNRANKED = -1e8  # BPE models score pieces of blanks alone below this

Found = tuple[float, tuple[int, ...]]  # tuples of numbers cost the garbage collector nothing, however many are kept


class Pieces(NamedTuple):
    """Vocabulary of a model: (score, ids) by piece, and how texts fall into words."""

    processor: sentencepiece.SentencePieceProcessor
    edges: dict[str, Found]
    longest: int
    unknown: float
    words: re.Pattern | None


def load_pieces(model: bytes) -> Pieces:
    """Read a model file's content.

    Unigram models hold log-probabilities of pieces. BPE models hold merge
    ranks instead; these count as ranks of frequency, whose probabilities fall
    off by Zipf's law. Pieces without a rank count as the rarest.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    usable = [
        i for i in range(processor.vocab_size())
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i))
    ]
    scores = {i: processor.get_score(i) for i in usable}
    if all(s == int(s) for s in scores.values()):
        ranks = {i: 2 - s if s > UNRANKED else len(scores) for i, s in scores.items()}
        total = sum(1 / rank for rank in ranks.values())
        scores = {i: -math.log(rank * total) for i, rank in ranks.items()}
    # in units of 2 ** -20 sums are exact, so equally good ways through long runs of one character are seen as equal
    edges = {processor.id_to_piece(i): (round(scores[i] * 2**20) / 2**20, (i,)) for i in usable}
    blanks_lead = not any(BLANK in piece.lstrip(BLANK) for piece in edges)
    alone = "".join(c for c in "\t\n\r" if not any(c in piece for piece in edges))
    words = re.compile(f"{BLANK}+[^{BLANK}{alone}]*|[^{BLANK}{alone}]+" + f"|[{alone}]" * bool(alone)) if blanks_lead else None
    return Pieces(processor, edges, max(map(len, edges), default=1), min((score for score, _ in edges.values()), default=0.0) - 10, words)


def _unknown_ids(character: str, processor: sentencepiece.SentencePieceProcessor) -> tuple[int, ...]:
    """A character without a piece of its own: its bytes, if the model has them."""
    ids = tuple(processor.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode())
    return ids if all(map(processor.is_byte, ids)) else (processor.unk_id(),)


def best_segmentations(word: str, pieces: Pieces, n: int) -> tuple[Found, ...]:
    """The ``n`` best segmentations of a word as (score, ids), best first."""
    size = len(word)
    best = [0.0] + [-math.inf] * size
    into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    for i in range(size):
        here = best[i]
        for j in range(i + 1, min(size, i + pieces.longest) + 1):
            edge = pieces.edges.get(word[i:j])
            if edge is None:
                if j > i + 1:
                    continue
                edge = (pieces.unknown, _unknown_ids(word[i], pieces.processor))
            into[j].append((i, *edge))
            if here + edge[0] > best[j]:
                best[j] = here + edge[0]
    found: list[Found] = []
    # (estimate, position, order of entry, score behind it, link to the pieces behind it); of equal
    # estimates the one nearest to the start goes first, or long runs of one character would fan out
    queue: list = [(-best[size], size, 0, 0.0, None)]
    entered = 0
    while queue and len(found) < n:
        _, at, _, behind, rest = heapq.heappop(queue)
        if at == 0:
            ids: list[int] = []
            while rest:
                ids += rest[0]
                rest = rest[1]
            found.append((behind, tuple(ids)))
            continue
        for start, score, ids in into[at]:
            entered += 1
            heapq.heappush(queue, (-(best[start] + score + behind), start, entered, score + behind, (ids, rest)))
    return tuple(found)


class _Words(dict):
    """Best score, loss of the second best and best ids by word, worked out when first asked for."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.matcher = ahocorasick.Automaton()
        for piece, (score, ids) in pieces.edges.items():
            self.matcher.add_word(piece, (len(piece), score, ids))
        self.matcher.make_automaton()
        self.characters = {piece for piece in pieces.edges if len(piece) == 1}

    def __missing__(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        found = self._forward(word) if self.characters.issuperset(word) else self._search(word)
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_WORDS:  # frequent words come early
            self[word] = found
        return found

    def _search(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        (score, ids), *second = best_segmentations(word, self.pieces, 2)
        return score, score - second[0][0] if second else math.inf, ids

    def _forward(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        """The Viterbi pass alone. The second best way leaves the best one for one node's second best piece."""
        size = len(word)
        best, second, into = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [(0, ())] * (size + 1)
        for last, (length, score, ids) in self.matcher.iter(word):
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                second[end] = best[end]
                best[end] = score
                into[end] = (length, ids)
            elif score > second[end]:
                second[end] = score
        loss, way, at = math.inf, [], size
        while at:
            loss = min(loss, best[at] - second[at])
            length, ids = into[at]
            way.append(ids)
            at -= length
        return best[size], loss, tuple(chain.from_iterable(reversed(way)))


class Encoder:
    """Encodes texts one after the other and remembers frequent words."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self.known = _Words(pieces)
        self.frequent = lru_cache(CACHED_OPTIONS)(lambda word: best_segmentations(word, pieces, n))

    def options(self, word: str) -> tuple[Found, ...]:
        """The best segmentations of a word. Those of long ones aren't kept: in texts without blanks, a word is the whole text."""
        return self.frequent(word) if len(word) <= CACHED_LENGTH else best_segmentations(word, self.pieces, self.n)

    def encode(self, text: str) -> tuple[float, np.ndarray, list[dict]]:
        """Score and ids of the best segmentation, and how each next best one differs from it."""
        normal = self.pieces.processor.normalize(text)
        words = self.pieces.words.findall(normal) if self.pieces.words else [normal] * bool(normal)
        if not words:
            return 0.0, np.zeros(0, np.int32), []
        scores, losses, ids = zip(*map(self.known.__getitem__, words))
        score = math.fsum(scores)
        loss = np.array(losses)
        # only words with the n - 1 smallest losses can differ in the n best texts
        least = np.sort(np.argsort(loss, kind="stable")[:self.n - 1] if len(loss) < 4 * self.n else np.argpartition(loss, self.n - 2)[:self.n - 1])
        options = {int(k): self.options(words[k]) for k in least if loss[k] < math.inf}
        changes: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for k, option in options.items():
            changes = heapq.nsmallest(self.n, (
                (lost + option[0][0] - other, (*taken, (k, rank)) if rank else taken)
                for lost, taken in changes for rank, (other, _) in enumerate(option)
            ))
        at = {k: sum(map(len, ids[:k])) for k in options}
        return score, np.fromiter(chain.from_iterable(ids), np.int32), [
            {"score": score - lost, "changes": [
                {"at": at[k], "length": len(ids[k]), "ids": options[k][rank][1]} for k, rank in taken
            ]}
            for lost, taken in changes[1:]
        ]


def with_changes(ids: list[int], changes: list) -> list[int]:
    """The ids of a next best segmentation, from the best one's."""
    out, done = [], 0
    for change in changes:
        out += [*ids[done:change["at"]], *change["ids"]]
        done = change["at"] + change["length"]
    return out + ids[done:]


_IDS = T.ArrayType(T.IntegerType())
_CHANGES = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("ids", _IDS)]))
ENCODED = T.StructType([
    T.StructField("ids", _IDS),
    T.StructField("score", T.DoubleType()),
    T.StructField("alternatives", T.ArrayType(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("changes", _CHANGES)]))),
])


def encode_pieces(docs: DataFrame, model: bytes, keep: list[str], text: str = "text", n: int = SEGMENTATIONS) -> DataFrame:
    """Encode whole documents and list their ``n`` best segmentations.

    ``model`` is the content of a SentencePiece model file. Returns the struct
    ``row`` with the columns ``keep``, the ``ids`` and log-probability ``score``
    of the best segmentation, and the next best ``alternatives``: their score
    and where they differ (see ``with_changes``). Short texts can have fewer
    than ``n``. A null text has null ids, an empty one no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    changes = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))
    alternatives = pa.list_(pa.struct([("score", pa.float64()), ("changes", changes)]))

    def begin():
        encoder = _encoder(shared.value, n)

        def compute(texts: pa.Array) -> list[pa.Array]:
            scores, best, others = zip(*((None, None, None) if t is None else encoder.encode(t) for t in texts.to_pylist()))
            flat = np.concatenate([b for b in best if b is not None] or [np.zeros(0, np.int32)])
            lists = pa.ListArray.from_arrays(pa.array(_offsets(best), pa.int32()), pa.array(flat))
            return [lists, pa.array(scores, pa.float64()), pa.array(others, alternatives)]

        return compute

    return annotate(docs, keep, text, begin, ENCODED)


def _offsets(lists: list[np.ndarray | None]) -> list[int | None]:
    """Where each list begins in all values joined; null for a null list."""
    ends = np.cumsum([0 if one is None else len(one) for one in lists]).tolist()
    return [*(None if one is None else end - len(one) for one, end in zip(lists, ends)), ends[-1] if ends else 0]


_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(model: bytes, n: int) -> Encoder:
    """The worker process's encoder; its frequent words stay known from task to task."""
    key = (hash(model), n)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(load_pieces(model), n)
    return _encoders[key]


def decode_pieces(encoded: DataFrame, model: bytes, keep: list[str], ids: str = "ids") -> DataFrame:
    """Texts of encoded documents: the struct ``row`` with the columns ``keep``, and ``text``.

    Gives back the text as the model normalises it, in which a lower one eighth
    block (U+2581) is a blank. Null ids give a null text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = T.StructType([encoded.schema[name] for name in keep])

    def decode(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                row, part = batch.slice(k, 500).columns
                starts, values, null = part.offsets.to_numpy(), part.values.to_numpy(), part.is_null().to_pylist()
                texts = [None if n else processor.decode(values[i:j].tolist()) for n, i, j in zip(null, starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([row, pa.array(texts, pa.string())], ["row", "text"])

    packed = encoded.select(F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"), F.col(ids))
    return packed.mapInArrow(decode, T.StructType([T.StructField("row", kept, False), T.StructField("text", T.StringType())]))


def read_model(path: str) -> bytes:
    """A tokenizer file's content. Tasks get it from the driver."""
    with open(path, "rb") as file:
        return file.read()
