"""Compare generic operators with brute-force results, exercising their large-data code paths."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airledger import storage
from airledger.functions.geo import EARTH_RADIUS_KM
from airledger.operators import joins, sampling
from airledger.operators.graph import connected_components
from airledger.operators.nearest import find_nearest_site
from airledger.operators.percentiles import exact_percentiles
from airledger.operators.ranking import add_row_numbers, with_previous_values
from airledger.operators.sampling import stratified_sample
from airledger.session import create_literal_df, overridden
from tests.comparing import assert_rows_equal, collect_sorted_rows

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_join_inputs(spark):
    """Build join inputs with null, unmatched and duplicate keys. A third of left rows have code 7."""
    code_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 0 THEN id END AS code"
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        code_expr, "1 AS day", "id"
    )
    lookup_df = spark.range(2000).selectExpr(
        "nullif(id div 2, 0) AS code", "1 AS day", "id AS value"
    )
    return skewed_df, lookup_df


def count_tasks_with_hot_key(joined_df) -> int:
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("code = 7")
    return hot_key_df.select("task").distinct().count()


@pytest.mark.parametrize("cluster", [None, "day"])
@pytest.mark.parametrize("limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_lookup_join_matches_left_join_and_distributes_hot_key(
    spark, monkeypatch, limit, cluster
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    with overridden(spark, NO_BROADCAST_OR_COALESCE_CONF):
        cluster_by = cluster and F.col(cluster)
        joined_df = joins.left_join_lookup(
            skewed_df, lookup_df, ["code", "day"], ["id"], cluster_by=cluster_by
        )
        assert count_tasks_with_hot_key(joined_df) >= 7
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, ["code", "day"], "left")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    with overridden(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["code", "day"], "id", how)
        assert count_tasks_with_hot_key(joined_df) >= 4
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, ["code", "day"], how)
    )


def test_connected_components_labels_chain_and_star_and_removes_intermediate_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 40)
    edges_df = spark.range(1, 200).selectExpr(
        "id AS source", "if(id < 100, id - 1, 100) AS target"
    )
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(sizes_df.drop("component")) == [(0, 100), (100, 100)]
    assert len(list(tmp_path.iterdir())) == 1


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, NULL, id * 7 % 50) AS tied", "id")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, ["tied", "id"])
        assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(collect_sorted_rows(df), 1)
    ]


def test_percentiles_are_exact_across_value_distributions(spark):
    rng = random.Random(1)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "hundred": [float(value) for value in range(100)],
        "dense": [rng.gauss(5, 0.01) for _ in range(3000)],
        "tied": [-0.0, 0.0] * 50 + [7.0],
        "extreme": [
            -math.inf,
            -1e300,
            -1e9,
            -3e7,
            -1e-300,
            1e-300,
            1e9,
            1e300,
            math.inf,
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {
        f"p{percent}": percent for percent in (1, 7, 20, 30, 40, 50, 90, 99, 100)
    }
    df = create_literal_df(spark, rows, "name string, x double")
    actual_df = exact_percentiles(df, ["name"], "x", percentiles)
    expected = []
    for name, values in groups.items():
        ranks = [-(-len(values) * percent // 100) for percent in percentiles.values()]
        expected.append(
            (name, len(values), *(sorted(values)[rank - 1] for rank in ranks))
        )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_nearest_site_handles_dense_clusters_antimeridian_and_pole(spark):
    rng = random.Random(2)

    def generate_coordinates(
        count: int, stddev_degrees: float
    ) -> list[tuple[float, float]]:
        centers = [(40, -100), (0, 180), (89.9, 0)]
        return [
            (
                min(lat + rng.gauss(0, stddev_degrees), 90),
                (lon + rng.gauss(180, stddev_degrees)) % 360 - 180,
            )
            for lat, lon in rng.choices(centers, k=count)
        ]

    def compute_great_circle_km(a, b) -> float:
        unit_vectors = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lat, lon in (map(math.radians, a), map(math.radians, b))
        ]
        return 2 * EARTH_RADIUS_KM * math.asin(math.dist(*unit_vectors) / 2)

    sites = generate_coordinates(400, 0.05) + generate_coordinates(30, 2)
    sites += sites[:20]
    points = generate_coordinates(100, 0.05) + generate_coordinates(200, 5) + sites[:5]
    expected = []
    for point_id, point in enumerate(points):
        distance_km, site_id = min(
            (round(compute_great_circle_km(point, site), 9), site_id)
            for site_id, site in enumerate(sites)
        )
        if distance_km <= 500:
            expected.append((point_id, site_id, distance_km))

    def make_locations_df(locations, id_column):
        rows = [(i, *location) for i, location in enumerate(locations)]
        return create_literal_df(
            spark, rows, f"{id_column} int, latitude double, longitude double"
        )

    assert 150 < len(expected) < len(points)
    actual_df = find_nearest_site(
        make_locations_df(points, "point"),
        make_locations_df(sites, "site"),
        500,
        sites_per_cube=8,
    )
    assert_rows_equal(actual_df, expected)


@pytest.fixture
def population(spark):
    """Build a large stratum (a third is one duplicated row) and strata sized at rounding boundaries."""
    rows = [("large", max(value, 9_999)) for value in range(30_000)]
    rows += [
        (f"of {size}", value)
        for size in (1, 100, 101)
        for value in [None, *range(1, size)]
    ]
    return create_literal_df(spark, rows, "stratum string, value int")


def test_sample_has_exact_stratum_sizes_and_counts_duplicates_as_separate_rows(
    population,
):
    sampled_rows = collect_sorted_rows(stratified_sample(population, ["stratum"], 100))
    expected_sizes = {"large": 300, "of 1": 1, "of 100": 1, "of 101": 2}
    expected_ranks = [
        (stratum, rank)
        for stratum, size in expected_sizes.items()
        for rank in range(1, size + 1)
    ]
    assert (
        sorted((stratum, rank) for stratum, _, rank, _ in sampled_rows)
        == expected_ranks
    )
    row_counts = Counter(row[:2] for row in sampled_rows)
    assert 70 < row_counts.pop(("large", 9_999)) < 130
    assert set(row_counts.values()) == {1}


def test_sample_depends_only_on_input_rows_and_seed(population, monkeypatch):
    sampled_rows = collect_sorted_rows(stratified_sample(population, ["stratum"], 100))
    assert (
        collect_sorted_rows(stratified_sample(population, ["stratum"], 100, seed=1))
        != sampled_rows
    )
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 64)
    monkeypatch.setattr(sampling, "_TICKETS_PER_BLOCK", 16)
    shuffled_df = population.repartition(5).sortWithinPartitions(F.desc("value"))
    assert (
        collect_sorted_rows(
            stratified_sample(shuffled_df, ["stratum"], 100, margin=0.05)
        )
        == sampled_rows
    )


def test_sampling_is_uniform_over_duplicate_and_unique_rows_in_small_strata(spark):
    values = ["once"] + ["twice"] * 2 + ["often"] * 7
    df = spark.range(20_000).withColumn("value", F.explode(F.lit(values)))
    sample_counts = dict(
        collect_sorted_rows(stratified_sample(df, ["id"], 10).groupBy("value").count())
    )
    assert sample_counts == pytest.approx(
        {"once": 2_000, "twice": 4_000, "often": 14_000}, abs=200
    )


def test_previous_row_is_found_across_buckets_of_any_size(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 2 AS key", "int(ln(id + 1) * 3) AS section"
    )
    lagged_df = with_previous_values(df, ["key"], "section", ["id"], ["id"])
    pairs = lagged_df.selectExpr("id", "previous.id AS before").collect()
    assert dict(pairs) == {n: n - 2 if n >= 2 else None for n in range(500)}
