"""Holdout splitting and stratified sampling for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import materialize_lookup


def is_holdout() -> Column:
    """Flag a deterministic 25% of `doc_id` values as the holdout set. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` distinct `doc_id` values per class in `label_col`.

    Each row includes its sample rank (`turn`) and `class_size`. Rows with a null id or label are
    dropped. A hash prefilter reduces each class to about twice the limit to avoid large sorts.
    """
    labelled = df.select("doc_id", label_col).dropna()
    class_sizes = materialize_lookup(
        labelled.groupBy(label_col).agg(F.count("*").alias("class_size"))
    )
    sample_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labelled.join(class_sizes, label_col).filter(
        sample_hash * F.col("class_size") <= 2 * limit + 100
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(sample_hash, "doc_id")
    )
    return (
        candidates.distinct()
        .withColumn("turn", sample_rank)
        .filter(F.col("turn") <= limit)
    )
