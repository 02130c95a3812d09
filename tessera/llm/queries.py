"""One job per operator over a folder of tables.

Each function takes the session and the folder, applies an operator with its
production settings to the whole table and returns one row per document, page
or match. Digests make large results comparable without storing texts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.class_model import language_scores
from tessera.llm.decontaminate import find_benchmark_passages, is_contaminated
from tessera.llm.merkle import build_manifest, folded, proof_digest, prove, record_digest
from tessera.llm.metric_join import similar_documents
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.neighbours import nearest_neighbours
from tessera.llm.page_text import main_texts
from tessera.llm.personal_data import KINDS, personal_data
from tessera.llm.pieces import decode_pieces, encode_pieces, read_model
from tessera.llm.quality import THRESHOLD, quality_scores, train_quality_model
from tessera.llm.ranked_search import ranked_search
from tessera.llm.sharding import shard_of, write_shuffled
from tessera.llm.token_counts import token_counts
from tessera.session import new_run_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _remainder(id: Column, n: int) -> Column:
    """Part of a fixed split of documents by their id; null ids are in part -1."""
    return F.coalesce(F.crc32(id.cast("string")) % n, F.lit(-1))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items met in every document."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return find_benchmark_passages(docs, benchmark, ["doc_id"]).select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to; the smallest id of a group is kept."""
    return near_duplicates(_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", "n_shingles", "component_id", (F.col("row.doc_id") == F.col("component_id")).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out quarter."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = train_quality_model(docs, labels, trainable=_remainder(F.col("doc_id"), 4) != 2)
    return quality_scores(docs, model, ["doc_id"]).select(
        "row.doc_id",
        (_remainder(F.col("row.doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _spans(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _joined_spans(*kinds: str) -> Column:
    """``kind:start:end`` of the spans of some kinds, joined by commas."""
    return F.array_join(F.transform(_spans(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    docs = personal_data(_table(spark, data_dir, "documents"), ["doc_id"])
    fixed = KINDS[:4]
    counts = [F.size(_spans(kind)).cast("long").alias(f"n_{kind}") for kind in fixed]
    return docs.select("row.doc_id", *counts, F.sha2(_joined_spans(*fixed), 256).alias("base_sha256"), _joined_spans(*KINDS).alias("spans"))


def _tokenizer(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces, with its next best segmentations, decoded again for comparison."""
    model = read_model(_tokenizer("piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("digest"))
    encoded = encode_pieces(docs, model, ["doc_id", "digest"]).select("row.*", "ids", "score", "alternatives")
    return decode_pieces(encoded, model, encoded.columns).select(
        "row.doc_id", F.size("row.ids").cast("long").alias("n_pieces"), "row.ids", "row.score", "row.alternatives",
        (F.xxhash64("text") == F.col("row.digest")).alias("round_trip"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in eight shards, and where a ninth would take them from."""
    written = write_shuffled(_table(spark, data_dir, "documents"), new_run_dir(spark, "shards"), 8)
    text = F.coalesce("row.text", F.lit(""))
    return written.select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("row.doc_id"), 9).alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in tokens of a byte-level vocabulary."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts(docs, read_model(_tokenizer("byte_bpe_50k.json")), ["doc_id", "n_bytes"])
    return counted.select("row.doc_id", "row.n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = main_texts(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_remainder(F.col("doc_id"), 10) == 0).alias("held_out"))
    return language_scores(docs, docs.where("NOT held_out"), ["doc_id", "held_out"]).select(
        "row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, checked again after one in seven was altered."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = _table(spark, data_dir, "documents").select(*columns, record_digest(*columns).alias("leaf"))
    docs = docs.withColumn("n_chars", F.col("n_chars") + altered.cast("int")).select("doc_id", "lang", "leaf", record_digest(*columns).alias("now"))
    manifest = build_manifest(docs, "leaf", "lang", ["doc_id"], ["doc_id", "now"])
    proofs = prove(manifest).withColumn("folded_root", folded(F.col("row.now")))
    return proofs.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), proof_digest().alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == manifest.root).alias("verified"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share four fifths of their shingles with others, and the groups that these links form."""
    return similar_documents(_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", "n_shingles", "component_id", "n_links", F.col("shingle_set").alias("class_id"),
    )
