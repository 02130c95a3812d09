import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.neighbours import SubstringIndex, nearest_neighbours
from tessera.llm.pieces import read_model
from tessera.llm.sharding import shard_of, write_shuffled
from tessera.llm.token_counts import count_tokens, token_counts
from tests.llm.conftest import ODD_TEXTS


def test_token_counts_are_the_tokenizers(spark, odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*ODD_TEXTS, "a<|endoftext|>b it's  \n\n x 12 3a_b", "  two words   é's" * 9]
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) if t else 0 for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.n_tokens for r in token_counts(docs, read_model(file), ["doc_id"]).orderBy("row.doc_id").collect()] == want
    assert count_tokens(texts, tokenizer, {}, batch_bytes=20).tolist() == want


def test_shards_hold_every_row_once_without_gaps(spark, odd_docs, scratch):
    written = write_shuffled(odd_docs, f"{scratch}/shards", 3, bucket_bytes=500)
    slots = defaultdict(list)
    for row in written.collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert written.select("row.*").exceptAll(odd_docs).isEmpty() and written.count() == odd_docs.count()
    again = write_shuffled(odd_docs, f"{scratch}/again", 3, bucket_bytes=500)
    assert again.exceptAll(written).isEmpty()
    assert write_shuffled(odd_docs.limit(0), f"{scratch}/none", 3).isEmpty()


def test_another_shard_takes_only_what_it_holds(spark):
    moved = spark.range(4000).select(shard_of(F.col("id"), 8).alias("a"), shard_of(F.col("id"), 9).alias("b")).where("a != b")
    assert [r.b for r in moved.select("b").distinct().collect()] == [8]
    assert 300 < moved.count() < 600


def test_probing_finds_every_code_in_the_radius():
    codes = np.random.default_rng(0).integers(0, 1 << 16, (3000, 3)).astype(np.uint16)
    index = SubstringIndex(codes)
    for radius in (0, 9, 17, 22):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(1) <= radius)
        assert index.within(codes[5], radius).tolist() == near.tolist()


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 24))
    vectors[500:900] = vectors[500]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [1.0]), (None, [1.0] * 24), (5400, [None] * 24), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        hits += len({i for i, _ in near} & set(order))
        assert len(near) == 10 and np.allclose([distance[i] for i, _ in near], [s for _, s in near])
    assert hits >= 0.9 * 300
    assert [i for i, _ in found[500]] == list(range(501, 511))
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_long_parts_are_counted_but_not_kept():
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    texts = ["\u6587\u5b57" * 500, "x" * 3000 + " word", "word word", "x" * 3000]
    known = {}
    want = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert count_tokens(texts, tokenizer, known).tolist() == want
    assert set(known) == {"word", " word"}
    assert count_tokens(texts, tokenizer, known).tolist() == want
