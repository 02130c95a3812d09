"""Turn raw documents into encoded training text.

The stages drop badly written documents, keep one of each group of near copies,
drop documents that hold benchmark passages, cover personal data and encode what
is left. Every stage but the last returns the columns of its input. ``run``
writes each stage's result to shared storage and goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.decontaminate import remove_contaminated
from tessera.llm.near_duplicates import keep_one_of_each_group
from tessera.llm.personal_data import cover_personal_data
from tessera.llm.pieces import encode_pieces, read_model
from tessera.llm.quality import keep_good, train_quality_model
from tessera.session import table_path

PIECE_MODEL = "piece_bpe_32k.model"  # in the folder that TOKENIZER_DIR names


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones among them, accepts."""
    return keep_good(docs, train_quality_model(docs, _table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80 % of their shingles."""
    return keep_one_of_each_group(docs, percent=80, band_values=5)  # two in a million such pairs never meet


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return remove_contaminated(docs, _table(spark, data_dir, "benchmark"))


def cover_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    covered = cover_personal_data(docs)
    return covered.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else covered


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with its next best segmentations for subword regularisation."""
    kept = [name for name in docs.columns if name != "text"]
    encoded = encode_pieces(docs, read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)), kept)
    return encoded.select(F.struct("ids", "score", "alternatives").alias("pieces"), "row.*")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", cover_private),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = _table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
