"""Write documents in random order into a number of shards.

The shuffle has two passes. The first scatters documents by a seeded hash into
buckets that fit into a task's memory. The second shuffles each bucket (Fisher
and Yates) and writes it into its shard. Every order is about equally likely,
and no task sees more than one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 64 << 20
COPIED_BUCKETS = 1_000_000  # up to so many, where each bucket starts is copied to every task, 12 bytes each


def shard_of(id: Column, shards: int, seed: int = 0) -> Column:
    """The shard that an id belongs to.

    Each shard draws a number for the id, and the highest wins. So one shard
    more takes over the ids that it wins and moves no others.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(F.xxhash64(F.lit(seed), k, id), k.alias("shard")))
    return F.array_max(draws)["shard"]


def write_shuffled(
    docs: DataFrame, path: str, shards: int, id: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle documents into shards below ``path`` and return what was written.

    Each shard is a folder of Parquet files, one for each bucket. The result
    has the document in the struct ``row``, its ``shard`` and its ``slot``, the
    gapless number in the shard's random order. Rows with equal or null ids go
    to the same shard but to different buckets, so a frequent id fills no task.
    Null texts and repeated rows are kept as they are. The same seed, table and
    file layout give the same order.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("bytes")).first()["bytes"] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"),
        shard_of(F.col(id), shards, seed).alias("shard"),
        F.xxhash64(*(F.col(f"`{name}`") for name in docs.columns if not isinstance(docs.schema[name].dataType, T.MapType))).alias("digest"),
        # rows of one id differ in the partition they are read in, and a lost task finds them there again
        F.xxhash64(F.lit(seed), id, F.spark_partition_id()).alias("draw"),
    ).withColumn("bucket", (F.col("shard") * buckets + F.pmod("draw", F.lit(buckets))).cast("int"))

    def shuffle(batches):
        bucket = [batch for batch in batches if batch.num_rows]
        if not bucket:
            return
        table = pa.Table.from_batches(bucket)
        start = np.argsort(table["digest"].to_numpy(), kind="stable")  # the same order whichever way the rows arrived
        order = start[np.random.default_rng([seed, table["bucket"][0].as_py()]).permutation(len(start))]
        place = 0
        while place < len(order):
            part = table.take(pa.array(order[place:place + 1000])).combine_chunks().to_batches()[0]
            numbers = pa.array(np.arange(place, place + len(part)))
            yield pa.RecordBatch.from_arrays([part["row"], part["shard"], part["bucket"], numbers], ["row", "shard", "bucket", "place"])
            place += len(part)

    shuffled = rows.drop("draw").repartitionById(shards * buckets, F.col("bucket")).mapInArrow(
        shuffle, T.StructType([rows.schema["row"], rows.schema["shard"], rows.schema["bucket"], T.StructField("place", T.LongType())])
    )
    shuffled.sortWithinPartitions("shard", "place").write.partitionBy("shard").parquet(path)

    written = spark.read.schema(shuffled.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    starts = sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    if shards * buckets <= COPIED_BUCKETS:
        starts = F.broadcast(starts)  # else Spark shuffles all documents before it knows how small this is
    return written.join(starts, "bucket").select("row", "shard", (F.col("start") + F.col("place")).alias("slot"))

