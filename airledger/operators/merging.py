"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire last row by `order`, with nulls sorted first.

    `aggregates` are computed over all rows for each key, and add or replace columns. This uses an
    aggregation rather than a window, so partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in {*keys, *order, *aggregates}
    ]
    return (
        # Spark uses a sort-based aggregation here, which is much faster with a leading hash key.
        rows.groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.max(F.struct(*order, *value_cols)).alias("_last"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "_last.*", *aggregates)
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `updates` plus the `target` rows that have no matching key in `updates`.

    The result uses the SparkSession of `target`. A streaming micro-batch comes from a session with
    adaptive query execution disabled, where a write would not be rebalanced.
    """
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(updates.select(*target.columns))
