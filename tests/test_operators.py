"""Test the generic operators against brute-force implementations on random, key-skewed data."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import connected_components, huber_loss, min_huber_loss
from tests.building import at, collect_sorted_rows
from vitalstrata.operators import kmeans
from vitalstrata.operators.components import find_component_roots
from vitalstrata.operators.frames import MAX_SETTINGS, collect_settings, create_local_df
from vitalstrata.operators.neighbours import count_opposite_neighbours
from vitalstrata.operators.overlaps import label_overlap_groups
from vitalstrata.operators.ranges import join_partial_aggregates
from vitalstrata.operators.robust_lines import fit_huber_lines
from vitalstrata.operators.running import as_of_join, running
from vitalstrata.operators.smoothing import Smoothing, with_trend


@pytest.fixture
def chance():
    return random.Random(7)


def random_skewed_key(rng: random.Random) -> int:
    return rng.choice([1, 1, 1, 2, 3])


def test_collect_settings_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_settings(spark.range(MAX_SETTINGS + 1))


@pytest.mark.parametrize("function", [sum, min, max])
def test_running_aggregates_carry_across_blocks(spark, chance, function):
    amounts = [chance.choice([None, chance.randint(-9, 99)]) for _ in range(200)]
    rows = [
        (random_skewed_key(chance), chance.randint(-60, 60), amount)
        for amount in amounts
    ]
    df = create_local_df(spark, rows, "k int, p int, v bigint")
    expected = []
    for key, position in sorted({row[:2] for row in rows}):
        values = [v for k, p, v in rows if k == key and p <= position and v is not None]
        expected.append((key, position, function(values) if values else None))
    assert (
        collect_sorted_rows(
            running(df, ["k"], "p", "floor(p / 7)", function.__name__, "v")
        )
        == expected
    )


def test_as_of_join_returns_latest_value_with_unbounded_lookback(spark, chance):
    def random_seconds() -> int:
        return chance.randint(-20, 20) * 40_000

    history = [
        (chance.choice([1, 1, 2]), random_seconds(), chance.randint(0, 99))
        for _ in range(30)
    ]
    probes = [
        (n, random_skewed_key(chance), random_seconds() if n % 9 else None)
        for n in range(100)
    ]
    probes_df = create_local_df(spark, probes, "n int, k int, s bigint")
    joined_df = as_of_join(
        probes_df,
        create_local_df(spark, history, "k int, s bigint, v int"),
        ["k"],
        "s",
        "v",
    )
    matches = [
        [(s, v) for k, s, v in history if k == key and time is not None and s <= time]
        for _, key, time in probes
    ]
    assert collect_sorted_rows(joined_df, "n", "v") == [
        (n, max(entries)[1] if entries else None) for n, entries in enumerate(matches)
    ]


def test_partial_aggregates_cover_exactly_the_points_in_each_range(spark, chance):
    def random_timestamp():
        return at(
            sum(
                unit * chance.choice([0, 0, 1, -1, 2])
                for unit in (1e-6, 0.5, 1, 60, 3600, 86400)
            )
        )

    points = sorted(
        {
            (random_skewed_key(chance), random_timestamp(), chance.randint(1, 200))
            for _ in range(1500)
        }
    )
    spans = [
        (random_skewed_key(chance), *sorted({random_timestamp(), random_timestamp()}))
        for _ in range(150)
    ]
    ranges = [
        (n, *span)
        for n, span in enumerate([*spans, (1, at(days=-4000), at(days=9))])
        if len(span) == 3
    ]
    partials_df = join_partial_aggregates(
        create_local_df(
            spark, ranges, "n int, k int, range_start timestamp, range_end timestamp"
        ),
        create_local_df(spark, points + points[:99], "k int, t timestamp, v int"),
        ["k"],
        "t",
        "v",
    )
    values_by_range = {
        n: [v for k, t, v in points if k == key and start <= t < end]
        for n, key, start, end in ranges
    }
    expected = [
        (n, len(vs) or None, sum(vs) or None, max(vs, default=None))
        for n, vs in values_by_range.items()
    ]
    totals_df = partials_df.groupBy("n").agg(
        {"points": "sum", "total": "sum", "peak": "max"}
    )
    assert (
        collect_sorted_rows(
            totals_df, "n", "`sum(points)`", "`sum(total)`", "`max(peak)`"
        )
        == expected
    )


def test_opposite_neighbour_counts_match_brute_force(spark, chance):
    points = [
        (
            random_skewed_key(chance),
            chance.random() < 0.5,
            *chance.choices(range(-25, 25), k=2),
        )
        for _ in range(900)
    ]
    points += [points[0]] * 300
    expected = [
        (
            n,
            sum(
                k == key and s != side and abs(a - x) <= 3 and abs(b - y) <= 2
                for k, s, a, b in points
            ),
        )
        for n, (key, side, x, y) in enumerate(points)
    ]
    rows = [(n, *point) for n, point in enumerate([*points, (1, True, None, 0)])]
    df = create_local_df(spark, rows, "n int, k int, s boolean, x bigint, y bigint")
    counts_df = count_opposite_neighbours(df, ["k"], "s", {"x": 3, "y": 2})
    assert collect_sorted_rows(counts_df, "n", "nearby") == [
        *expected,
        (len(points), 0),
    ]


def test_finds_component_roots_of_long_shuffled_chain(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:], strict=False)] + [
        (2, 9, 8),
        (2, 8, 9),
        (2, 5, 5),
    ]
    roots_df = find_component_roots(
        create_local_df(spark, edges, "k int, node bigint, other bigint"), ["k"]
    )
    assert collect_sorted_rows(roots_df) == [
        *((1, node, 0) for node in range(1, 300)),
        (2, 9, 8),
    ]


@pytest.mark.parametrize("unit", [1e-6, 37.0], ids=["microseconds", "minutes"])
def test_overlap_groups_match_brute_force(spark, chance, unit):
    starts = [
        (chance.choice([0, chance.randint(1, 150)]), chance.randint(-40, 40))
        for _ in range(900)
    ]
    spans = [
        (key, start * (40 if key == 0 else 1) + chance.randint(0, 30))
        for key, start in starts
    ]
    spans = [(key, start, start + chance.randint(1, 70)) for key, start in spans]
    edges = [
        (i, j)
        for (i, (key, a, b)), (j, (other_key, c, d)) in combinations(
            enumerate(spans), 2
        )
        if key == other_key and 2 * (min(b, d) - max(a, c)) >= max(b - a, d - c)
    ]
    rows = [
        (n, key, at(start * unit), at(end * unit))
        for n, (key, start, end) in enumerate(spans)
    ]
    intervals_df = create_local_df(
        spark, rows, "n int, k int, s timestamp, e timestamp"
    )
    labelled_df = label_overlap_groups(intervals_df, ["k"], "s", "e")
    ids_by_group = defaultdict(set)
    for n, *group in collect_sorted_rows(labelled_df, "n", "k", "overlap_group"):
        ids_by_group[tuple(group)].add(n)
    assert set(map(frozenset, ids_by_group.values())) == connected_components(
        range(len(spans)), edges
    )


@pytest.mark.parametrize("range_count", [None, 13])
def test_range_partitioned_smoothing_matches_single_pass(spark, chance, range_count):
    rows = [
        (random_skewed_key(chance), chance.randint(0, 400), n, chance.gauss(70, 4))
        for n in range(600)
    ]
    expected, states = {}, {}
    for key, time, n, value in sorted(rows):
        last_time, trend = states.get(key, (time, value))
        expected[n] = trend + max(-3, min(3, value - trend)) * (
            1 - 0.5 ** ((time - last_time) / 200)
        )
        states[key] = time, expected[n]
    df = create_local_df(spark, rows, "k bigint, t bigint, n int, v double")
    smoothed_df = with_trend(
        df, Smoothing("k", "t", "n", "v", half_life=200, max_step=3), range_count
    )
    assert dict(collect_sorted_rows(smoothed_df, "n", "trend")) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("shard_rows", "steps"),
    [(1000, 20_000), (40, 20_000), (1000, 4)],
    ids=["one shard", "many shards", "out of steps"],
)
def test_huber_fit_minimises_loss(spark, shard_rows, steps):
    rng = np.random.default_rng(3)
    series = {}
    for key, size in enumerate([300, 30, 6, 5]):
        x = -rng.uniform(0, 100, size)
        noise = rng.normal(0, 0.7, size) + 25 * (rng.random(size) < 0.2)
        series[key] = x, 70 + 0.05 * x + (noise if size > 5 else 0)
    rows = [
        (key, n, len(x), x[n], y[n])
        for key, (x, y) in series.items()
        for n in range(len(x))
    ]
    points_df = create_local_df(
        spark, rows, "k bigint, n int, key_rows bigint, x double, y double"
    )
    lines = collect_sorted_rows(fit_huber_lines(points_df, "k", "n", shard_rows, steps))
    assert [line[:2] for line in lines] == [
        (key, len(x)) for key, (x, _) in series.items()
    ]
    for key, _, intercept, slope, loss in lines:
        x, y = series[key]
        assert loss == pytest.approx(huber_loss(y - intercept - slope * x), abs=1e-9)
        assert loss <= min_huber_loss(x, y) * 1.001 + 1e-9


def test_huber_fit_raises_when_convergence_cannot_be_verified(spark):
    rows = [
        (1, n, 5, float(n), y)
        for n, y in enumerate([1e308, -1e308, 1e308, 1e308, -1e308])
    ]
    with pytest.raises(ArithmeticError, match="k 1"):
        fit_huber_lines(
            create_local_df(
                spark, rows, "k bigint, n int, key_rows bigint, x double, y double"
            ),
            "k",
            "n",
        )


def test_kmeans_fills_every_cluster_for_low_variance_vectors_regardless_of_partitioning(
    spark,
):
    vectors = np.random.default_rng(1).dirichlet([5e6] * 8, 3000)
    df = create_local_df(
        spark, [(vector.tolist(),) for vector in vectors], "v array<double>"
    )
    centroids, other_centroids = (
        kmeans.fit(df.repartition(num_partitions), "v", 8, k=4)[0]
        for num_partitions in (1, 7)
    )
    assert centroids == pytest.approx(other_centroids, abs=1e-12)
    assert (
        np.bincount(
            np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1),
            minlength=4,
        ).min()
        > 500
    )


def test_kmeans_reseeds_empty_cluster_and_caps_k_at_distinct_vector_count(spark):
    df = create_local_df(
        spark, [([0.0],), ([1.0],), ([1.0],), ([10.0],)], "vector array<double>"
    )
    initial_centroids = np.array([[[1.0], [99.0]]])
    assert kmeans._run_iteration(df, initial_centroids, initial_centroids)[
        0
    ].tolist() == [[[3.0], [10.0]]]
    assert sorted(kmeans.fit(df, "vector", 1, k=4)[1].tolist()) == [
        [0.0],
        [1.0],
        [10.0],
    ]


def test_kmeans_converges_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(1).dirichlet([2, 1, 1, 3], 4000)
    df = create_local_df(
        spark, [(vector.tolist(),) for vector in vectors], "v array<double>"
    )
    centroids, means = kmeans.fit(df, "v", 4, k=3)
    labels, next_labels = (
        np.linalg.norm(vectors[:, None] - centres, axis=2).argmin(axis=1)
        for centres in (centroids, means)
    )
    assert means == pytest.approx(
        np.array([vectors[labels == n].mean(axis=0) for n in range(3)])
    )
    assert (labels != next_labels).mean() <= kmeans.MAX_REASSIGNED_FRACTION
    assert kmeans.fit(df.repartition(5), "v", 4, k=3)[1] == pytest.approx(means)
