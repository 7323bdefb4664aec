"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sample hash. A source reaches its target with full passes over its
documents, plus the documents whose hash is below a threshold. The threshold is found by summing
word counts by source and hash prefix, then refining only the bucket where the budget runs out.
Because the hashes are fixed, a smaller budget always samples a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import WORD_PATTERN, read_corpus
from airledger.operators.joins import broadcast_if_small, broadcast_or_salted_join
from airledger.operators.ranking import add_row_numbers
from airledger.storage import materialize, materialize_and_count

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each document's `doc_id`, `source` and `size` in words (0 for null text)."""
    # Replace each word with one character; regexp_count would build an array of all matches.
    word_markers = F.regexp_replace(
        F.concat_ws(" ", "text", F.lit("end")), rf"\s*+{WORD_PATTERN}", "."
    )
    word_count = F.octet_length(word_markers) - 1
    return materialize(
        documents.select("doc_id", "source", word_count.cast("long").alias("size")),
        "sizes",
    )


def cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = add_row_numbers(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute `source_size`, `target`, full `passes` and `threshold` per `source` and `budget`.

    A budget is a fraction of the total word count, allocated to sources by `weight`. Targets are
    capped at `max_passes` times the source size; the excess is redistributed, or left unused if all
    sources are capped. The sampled word count is within half a document of the target. Null is a
    valid source, and a source without a weight gets no allocation. Rows sharing a `doc_id`,
    including null, are sampled together. A boundary document is included if the error is the same
    with or without it. Empty input yields an empty plan, and sources with no words get a 0 target.
    """
    targets = materialize(
        _compute_targets(sizes, weights, budgets, max_passes), "mix-targets"
    )
    plan = targets.join(
        _find_sampling_thresholds(sizes, targets), ["source_key", "budget"], "left"
    )
    return plan.selectExpr(
        "source",
        "budget",
        "source_size",
        "target",
        "passes",
        "coalesce(threshold, 0) AS threshold",
    )


def count_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each `row` as a struct, with its `source_size`, `target` and `copies` per `budget`."""
    plan, plan_count = materialize_and_count(
        plan.select(_source_key(), "*").drop("source"), "mix-plan"
    )
    hashed = df.select(F.struct("*").alias("row"), _source_key(), _sample_hash())
    return broadcast_or_salted_join(
        hashed, plan, plan_count, ["source_key"], "draw", "inner"
    ).selectExpr(
        "row",
        "budget",
        "source_size",
        "target",
        "int(passes) + int(draw < threshold) AS copies",
    )


def sample_mix(documents: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Sample documents for one budget in the plan, numbering each row's copies by `epoch` from 1.

    An existing `epoch` column is replaced; all other columns are preserved.
    """
    sampled = count_copies(documents, plan.filter(F.col("budget") == budget)).filter(
        "copies > 0"
    )
    exploded = sampled.select("row", F.expr("explode(sequence(1, copies)) AS epoch"))
    row_with_epoch = F.col("row").withField("epoch", F.col("epoch"))
    return exploded.select(row_with_epoch.alias("row")).select("row.*")


def _source_key() -> Column:
    """Build a null-safe join key from `source`."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _sample_hash() -> Column:
    doc_hash = F.xxhash64(F.lit("mix"), "doc_id")
    return F.shiftrightunsigned(doc_hash, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    source_weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources = materialize(
        sizes.groupBy(_source_key(), "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("most", F.col("source_size") * float(max_passes)),
        "mix-sources",
    )
    budget_levels = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(_solve_words_per_weight(sources, budget)).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    return (
        sources.select("*", F.inline(F.array(*budget_levels)))
        .withColumn("target", F.expr("least(level * weight, most)"))
        .withColumn(
            "passes", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that exhaust the budget, subject to source caps."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("most")
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0)
        )
        [next_estimate] = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget by refining a histogram 12 bits at a time."""
    hashed = sizes.filter("size > 0").select(_source_key(), _sample_hash(), "size")
    pending = targets.selectExpr(
        "source_key",
        "budget",
        "0L AS prefix",
        "greatest(target - passes * source_size, 0) AS room",
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        hashed = hashed.withColumn("bucket", F.shiftright("draw", shift))
        running_total = F.sum("words").over(
            Window.partitionBy("source_key", "prefix").orderBy("bucket")
        )
        histogram = (
            hashed.groupBy("source_key", "bucket")
            .agg(
                F.expr("sum(size) words"),
                F.expr("min(draw) low"),
                F.expr("max(draw) high"),
            )
            .withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
            .withColumn("before", running_total - F.col("words"))
        )
        boundaries, unresolved_count = materialize_and_count(
            histogram.join(pending, ["source_key", "prefix"])
            .filter("before <= room AND room < before + words")
            .withColumn("room", F.expr("room - before")),
            "mix-boundaries",
            where="low < high",
        )
        resolved.append(boundaries.filter("low = high"))
        if not unresolved_count:
            break
        unresolved = boundaries.filter("low < high")
        pending = unresolved.selectExpr(
            "source_key", "budget", "bucket AS prefix", "room"
        )
        hashed = hashed.join(
            broadcast_if_small(unresolved, unresolved_count),
            ["source_key", "bucket"],
            "semi",
        )
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "source_key", "budget", "low + int(2 * room >= words) AS threshold"
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the words sampled from each document, including repeats, for a corpus-sized mix."""
    sizes = document_sizes(read_corpus(spark, corpus, "documents"))
    return count_copies(sizes, plan_mix(sizes, cyclic_weights(sizes))).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "row.size * copies AS taken",
        "copies",
        "row.source",
    )
