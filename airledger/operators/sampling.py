"""Deterministic stratified sampling with exact sample sizes.

Each row, including each duplicate, gets a sort key (`_ticket`) between 0 and 1 from a hash of its
values, and the rows with the lowest keys are selected. All rows are equally likely, and neither
input order nor task retries affect the sample. Only the few candidate rows are shuffled in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import materialize_lookup
from airledger.storage import checkpoint

_DUPLICATE_THRESHOLD = 4
_COPIES_PER_CHUNK = 65_536
_TICKETS_PER_BLOCK = 65_536


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample `ceil(n / one_in)` of each stratum's n rows without replacement.

    Adds `sample_pos` (1-based within the stratum) and `stratum_rows`. Strata must not be null.

    Only sort keys below a threshold are ranked. The threshold is `margin` standard deviations above
    the expected largest selected key. It is raised if a stratum has too few candidates, so it does
    not affect the result.
    """
    if one_in < 1 or margin <= 0:
        raise ValueError("one_in must be at least 1 and margin above 0")
    strata = list(strata)
    quotas = materialize_lookup(
        rows.groupBy(*strata)
        .agg(F.count("*").alias("stratum_rows"))
        .withColumn("_quota", F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
    )
    population = _with_fingerprint(rows, seed).join(quotas, strata)
    while True:
        threshold = (F.col("_quota") + margin * (F.sqrt("_quota") + 3)) / F.col(
            "stratum_rows"
        )
        candidates = checkpoint(
            _generate_candidates(population.withColumn("_cut_off", threshold))
        )
        filled_strata = (
            candidates.groupBy(*strata, "_quota").count().filter("count >= _quota")
        )
        if quotas.join(filled_strata, strata, "left_anti").isEmpty():
            break
        margin *= 4
    sample = _rank_candidates(candidates, strata, rows.columns).filter(
        "sample_pos <= _quota"
    )
    return sample.select(*rows.columns, "sample_pos", "stratum_rows")


def _with_fingerprint(rows: DataFrame, seed: int) -> DataFrame:
    """Add a row hash, `_fingerprint`, and set `_many` if its count exceeds the duplicate limit."""
    # Spark's hash skips nulls, so include each column's null indicator.
    fingerprint = F.xxhash64(F.lit(seed), *rows.columns, *map(F.isnull, rows.columns))
    hashed = rows.withColumn("_fingerprint", fingerprint)
    duplicate_flags = hashed.groupBy("_fingerprint").agg(
        (F.count("*") > _DUPLICATE_THRESHOLD).alias("_many")
    )
    return hashed.join(
        materialize_lookup(duplicate_flags.filter("_many")), "_fingerprint", "left"
    )


def _generate_candidates(population: DataFrame) -> DataFrame:
    """Assign sort keys and return one row per key below the threshold.

    The minimum key among a row's duplicates is drawn first, and the rest uniformly above it. The
    minimum is at least the first draw divided by the number of copies, which allows most rows to be
    filtered out before the shuffle.
    """
    first_draw = _hash_to_uniform(F.lit(0))
    min_key = F.col("_lowest")
    last_index = F.col("_copies") - 1
    chunk_end = F.least(F.col("_chunk") + _COPIES_PER_CHUNK - 1, last_index)
    key_offset = F.when(
        F.col("_copy") > 0, (1 - min_key) * _hash_to_uniform(F.col("_copy"))
    ).otherwise(0)
    return (
        population.filter(
            F.col("_many") | (first_draw < _DUPLICATE_THRESHOLD * F.col("_cut_off"))
        )
        .groupBy(*population.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_lowest", -F.expm1(F.log1p(-first_draw) / F.col("_copies")))
        .filter("_lowest < _cut_off")
        # Split heavily duplicated rows into chunks to spread key generation across tasks.
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition("_fingerprint", "_chunk")
        .withColumn("_copy", F.explode(F.sequence("_chunk", chunk_end)))
        .withColumn("_ticket", min_key + key_offset)
        .filter("_ticket < _cut_off")
    )


def _hash_to_uniform(copy_index: Column) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64("_fingerprint", copy_index.cast("long")), 11)
        / 2.0**53
    )


def _rank_candidates(
    candidates: DataFrame, strata: list[str], tie_breakers: list[str]
) -> DataFrame:
    """Rank each stratum's candidates by sort key, sorting in blocks of bounded size."""
    block_id = F.floor(F.col("_ticket") * F.col("stratum_rows") / _TICKETS_PER_BLOCK)
    with_blocks = candidates.withColumn("_block", block_id)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("_block")
    )
    offsets = (
        with_blocks.groupBy(*strata, "_block")
        .count()
        .select(*strata, "_block", (cumulative_count - F.col("count")).alias("_offset"))
    )
    block_window = Window.partitionBy(*strata, "_block").orderBy(
        "_ticket", *tie_breakers
    )
    return with_blocks.join(offsets, [*strata, "_block"]).withColumn(
        "sample_pos", F.col("_offset") + F.row_number().over(block_window)
    )
