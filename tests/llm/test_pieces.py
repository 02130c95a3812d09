import os
import random

import numpy as np
import pytest

from tessera.llm.pieces import Encoder, best_segmentations, decode_pieces, encode_pieces, load_pieces, read_model, with_changes


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_scores(word, pieces):
    """Scores of every way to cut a word of known characters."""
    if not word:
        return [0.0]
    known = [(pieces.edges[word[:j]][0], word[j:]) for j in range(1, len(word) + 1) if word[:j] in pieces.edges]
    return [score + rest for score, left in known for rest in all_scores(left, pieces)]


def test_best_segmentations_are_the_best_of_all(model):
    pieces, rng = load_pieces(model), random.Random(2)
    encoder = Encoder(pieces, 5)
    for _ in range(150):
        word = "▁" + "".join(rng.choices("thesaion", k=rng.randint(0, 8)))
        want = sorted(all_scores(word, pieces), reverse=True)[:5]
        found = best_segmentations(word, pieces, 5)
        assert [score for score, _ in found] == pytest.approx(want)
        assert len({ids for _, ids in found}) == len(found)
    for text in ("the cat at", "it is on", "a a a"):
        score, ids, others = encoder.encode(text)
        want = sorted(all_scores(pieces.processor.normalize(text), pieces), reverse=True)[:5]
        assert [score, *(o["score"] for o in others)] == pytest.approx(want)
        assert all(pieces.processor.decode(with_changes(ids.tolist(), o["changes"])) == text for o in others)


def test_best_of_long_texts_are_the_best_of_all(model, monkeypatch):
    pieces, rng = load_pieces(model), random.Random(3)
    partition = np.argpartition

    def unordered(values, kth):
        """Some processors leave the values below ``kth`` in order, which isn't promised."""
        at = partition(values, kth)
        return np.concatenate([at[:kth][::-1], at[kth:]])

    monkeypatch.setattr(np, "argpartition", unordered)
    encoder = Encoder(pieces, 4)
    for _ in range(200):
        text = " ".join("".join(rng.choices("thesaion", k=rng.randint(2, 7))) for _ in range(rng.randint(17, 40)))
        want = [0.0]
        for word in pieces.words.findall(pieces.processor.normalize(text)):
            want = sorted((a + b for a in want for b in all_scores(word, pieces)), reverse=True)[:4]
        score, _, others = encoder.encode(text)
        assert [score, *(o["score"] for o in others)] == pytest.approx(want, abs=1e-6, rel=0)


def test_documents_survive_encoding(spark, odd_docs, model):
    encoded = encode_pieces(odd_docs, model, odd_docs.columns).select("row.text", "ids")
    decoded = decode_pieces(encoded.withColumnRenamed("text", "before"), model, ["before"]).collect()
    assert len(decoded) == odd_docs.count()
    assert all(r.text == r.row.before for r in decoded)


def test_long_words_are_not_kept(model):
    encoder = Encoder(load_pieces(model), 3)
    first = encoder.encode("ab" * 400)
    assert encoder.frequent.cache_info().currsize == 0 and not encoder.known
    assert encoder.encode("ab" * 400)[2] == first[2]
