"""Exact percentiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket width is 1/64 near zero and 1.6% far from it, so under 100,000 buckets cover all doubles.
_BUCKETS_PER_UNIT = 64


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `column` for each group.

    Returns the keys, `value_count` and one column per entry of `percentiles`, whose values range
    from 1 to 100. Rows with a null value or key are ignored.

    To avoid sorting or collecting a whole group, rows are first reduced to counts per value. A
    cumulative histogram then locates each percentile's bucket, and only those buckets are sorted.
    """
    bucket = F.rint(F.signum(column) * F.log1p(F.abs(column)) * _BUCKETS_PER_UNIT)
    counts = (
        df.select(*keys, F.col(column).alias("value"), bucket.alias("band"))
        # Apply the null filters implied by the join below so both uses of `counts` share one scan.
        .filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "value", "band"))
        )
        .groupBy(*keys, "band", "value")
        .agg(F.count("*").alias("copies"))
    )
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumn("value_count", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "rank_in_band", F.expr("(value_count * percent + 99) div 100 - below")
        )
        .filter(F.col("rank_in_band").between(1, F.col("size")))
    )
    bucket_window = Window.partitionBy(*keys, "band", "percent").orderBy("value")
    return (
        counts.join(target_buckets, [*keys, "band"])
        .withColumn(
            "reached", F.sum("copies").over(bucket_window) >= F.col("rank_in_band")
        )
        .filter("reached")
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.min(F.when(F.col("percent") == percentile, F.col("value"))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            )
        )
    )
