"""Reading numeric feature rows for classification.

Rows are Parquet tables (point_id, features ARRAY<DOUBLE>[, label]) or
headerless CSV lines whose last field is the label (or, for rows to score, a
placeholder that is not parsed). A row is usable when it has exactly the
expected number of features, none is NaN or missing, and its label, where one
is read, is 0 or 1; other rows are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_FEATURES = 20


def rejection_reason(features: Column, width: int = N_FEATURES) -> Column:
    return (
        F.when(features.isNull(), F.lit("missing features"))
        .when(F.size(features) != width, F.lit("wrong width"))
        .when(F.exists(features, lambda x: x.isNull() | F.isnan(x)), F.lit("NaN or missing value"))
    )


def _reason(df: DataFrame, width: int) -> Column:
    reason = rejection_reason(F.col("features"), width)
    if "label" not in df.columns:
        return reason
    known = F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    return F.coalesce(reason, F.when(~known, F.lit("label is not 0 or 1")))


def usable(df: DataFrame, width: int = N_FEATURES) -> DataFrame:
    return df.where(_reason(df, width).isNull())


def unusable(df: DataFrame, width: int = N_FEATURES) -> DataFrame:
    return df.withColumn("reason", _reason(df, width)).where(F.col("reason").isNotNull())


def read_points(spark: SparkSession, path: str, fmt: str = "parquet", labelled: bool = True, id_field: int | None = None) -> DataFrame:
    """Feature rows as they are stored, usable or not."""
    return _read(spark, path, fmt, labelled, id_field)


def read_labelled_points(spark: SparkSession, path: str, fmt: str = "parquet", width: int = N_FEATURES) -> DataFrame:
    """(point_id, features, label) of usable rows."""
    return usable(_read(spark, path, fmt, labelled=True), width)


def read_unlabelled_points(spark: SparkSession, path: str, fmt: str = "parquet", width: int = N_FEATURES,
                           id_field: int | None = None) -> DataFrame:
    """(point_id, features) of usable rows; no label is read. For CSV input,
    ``id_field`` names the 0-based field that holds the row id (it is not a
    feature), or is -1 where the id stands in place of the label; without it ids
    are generated."""
    return usable(_read(spark, path, fmt, labelled=False, id_field=id_field), width)


def _read(spark: SparkSession, path: str, fmt: str, labelled: bool, id_field: int | None = None) -> DataFrame:
    if fmt == "parquet":
        schema = "point_id bigint, features array<double>" + (", label double" if labelled else "")
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        fields = F.split(F.col("value"), ",")
        if id_field is None:
            point_id = F.monotonically_increasing_id()
        elif id_field == -1:
            point_id = F.trim(F.element_at(fields, -1)).try_cast("bigint")
        else:
            point_id = F.trim(F.get(fields, id_field)).try_cast("bigint")
            fields = F.filter(fields, lambda x, i: i != id_field)
        features = F.transform(F.slice(fields, 1, F.size(fields) - 1), lambda x: F.trim(x).try_cast("double"))
        cols = [point_id.alias("point_id"), features.alias("features")]
        if labelled:
            cols.append(F.trim(F.element_at(fields, -1)).try_cast("double").alias("label"))
        return spark.read.text(path).select(*cols)
    raise ValueError(f"unknown format {fmt!r}")
