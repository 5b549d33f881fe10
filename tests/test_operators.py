"""Tests comparing the operators with plain Python reference implementations."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from comarca.operators import cleaning, dedupe, impute, ranking
from comarca.operators.components import find_component_roots
from comarca.operators.fuzzy import match_within_edit_distance
from comarca.operators.two_way import estimate_missing_cells
from tests.support import make_df, collect_sorted_rows


def test_cast_columns_by_source_and_target_type(spark):
    df = make_df(
        spark,
        "a string, b string, c int, d double, e int",
        [(" 7.0", "2.5", None, float("nan"), 3)],
    )
    target_types = {
        "a": LongType(),
        "b": DoubleType(),
        "c": StringType(),
        "d": DoubleType(),
        "e": LongType(),
    }
    cast_df = cleaning.cast_columns(df, target_types)
    assert collect_sorted_rows(cast_df) == [(7, 2.5, "", None, 3)]
    assert [field.dataType for field in cast_df.schema] == list(target_types.values())
    with pytest.raises(TypeError):
        cleaning.cast_columns(df, {"d": LongType()})


def test_keep_first_preserves_null_in_first_row(spark):
    df = make_df(
        spark,
        "k int, file string, line int, v string",
        [(1, "b", 1, "late"), (1, "a", 9, None)],
    )
    assert collect_sorted_rows(dedupe.keep_first(df, ["k"], ["file", "line"])) == [
        (1, None)
    ]


def test_max_per_key_aggregates_columns_independently(spark):
    df = make_df(spark, "k int, a int, b int", [(1, 60, 40), (1, 30, 60)])
    assert collect_sorted_rows(dedupe.max_per_key(df, ["k"])) == [(1, 60, 60)]


ROWS_WITH_NULLS = [
    (1, "a", 1),
    (1, "a", None),
    (1, "a", None),
    (1, "b", None),
    (1, None, 9),
    (1, None, None),
    (2, "a", None),
]


def test_scope_mean_includes_group_imputations_and_applies_to_null_keys(spark):
    imputed_df = impute.fill_with_hierarchical_mean(
        make_df(spark, "s int, g string, v long", ROWS_WITH_NULLS), "v", ["s"], ["g"]
    )
    assert collect_sorted_rows(imputed_df.filter("v IS NULL").drop("v")) == [
        (1, None, 3.0, "scope"),
        (1, "a", 1.0, "group"),
        (1, "a", 1.0, "group"),
        (1, "b", 3.0, "scope"),
        (2, "a", None, "none"),
    ]


def test_fill_with_mean_uses_global_mean(spark):
    imputed_df = impute.fill_with_mean(
        make_df(spark, "s int, g string, v long", ROWS_WITH_NULLS), "v"
    )
    assert set(collect_sorted_rows(imputed_df, "v", "filled_value")) == {
        (1, 1.0),
        (9, 9.0),
        (None, 5.0),
    }


def test_concentration_across_bands_and_ties(spark):
    rng = random.Random(3)
    size_choices = [
        1,
        2,
        2,
        7,
        ranking.BAND_WIDTH - 1,
        ranking.BAND_WIDTH,
        200_000,
        200_001,
        5 * 10**9,
    ]
    groups = {
        group: sorted(rng.choices(size_choices[: group % 9 + 1], k=rng.randint(1, 30)))
        for group in range(60)
    }
    df = make_df(
        spark,
        "g int, x long",
        [(group, size) for group, sizes in groups.items() for size in sizes],
    )
    actual = collect_sorted_rows(ranking.compute_concentration(df, ["g"], "x"))
    assert len(actual) == len(groups)
    for group, *metrics in actual:
        sizes = groups[group]
        total, n = sum(sizes), len(sizes)
        gini = sum(abs(a - b) for a, b in product(sizes, sizes)) / (2 * n * total)
        count_to_half_total = next(
            count
            for count, running_total in enumerate(accumulate(reversed(sizes)), 1)
            if 2 * running_total >= total
        )
        assert metrics == [
            n,
            total,
            statistics.median(sizes),
            pytest.approx(gini),
            count_to_half_total,
        ]


@pytest.mark.parametrize("count", [0, 3, 1002])
def test_distributed_ntile_matches_window_ntile(spark, count):
    df = spark.range(count).withColumn("tied", F.hash("id") % 3)
    expected_df = df.withColumn(
        "part", F.ntile(4).over(Window.orderBy("tied", "id")) - 1
    )
    assert collect_sorted_rows(
        ranking.distributed_ntile(df, ["tied", "id"], 4, "part")
    ) == collect_sorted_rows(expected_df)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])] + [
        (2, 50, leaf) for leaf in range(100)
    ]
    edges += [
        (3, rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)
    ] * 2
    components = {
        (scope, node): {node} for scope, *endpoints in edges for node in endpoints
    }
    for scope, a, b in edges:
        merged = components[scope, a] | components[scope, b]
        components |= {(scope, node): merged for node in merged}
    expected = sorted(
        (*key, min(nodes)) for key, nodes in components.items() if key[1] != min(nodes)
    )
    assert (
        collect_sorted_rows(
            find_component_roots(
                make_df(spark, "s int, a long, b long", edges), ["s"], "a", "b"
            )
        )
        == expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)

    def generate_words():
        return {
            (
                rng.randrange(2),
                "".join(rng.choices("aé\N{ROCKET}", k=rng.randrange(10))),
            )
            for _ in range(400)
        }

    texts = generate_words()
    candidates = generate_words()
    pairs = [
        (s, a, b, edit_distance(a, b))
        for (s, a), (t, b) in product(texts, candidates)
        if s == t
    ]
    expected = [pair for pair in pairs if pair[-1] <= limit]
    left_df = make_df(spark, "s int, a string", texts)
    right_df = make_df(spark, "s int, b string", candidates)
    assert collect_sorted_rows(
        match_within_edit_distance(left_df, right_df, ["s"], "a", "b", limit)
    ) == sorted(expected)


def reference_two_way_estimates(observed, num_iterations):
    def fit_factors(axis, other_factors):
        totals = defaultdict(float)
        divisors = defaultdict(float)
        for cell, value in observed.items():
            totals[cell[axis]] += value
            divisors[cell[axis]] += other_factors[cell[1 - axis]]
        return {
            key: total / divisors[key] if divisors[key] else 0.0
            for key, total in totals.items()
        }

    column_factors = {column: 1.0 for _, column in observed}
    for _ in range(num_iterations):
        row_factors = fit_factors(0, column_factors)
        column_factors = fit_factors(1, row_factors)
    return {
        (r, c): row_factors[r] * column_factors[c]
        for r, c in product(row_factors, column_factors)
        if (r, c) not in observed
    }


@pytest.mark.parametrize("sweeps", [1, 10])
def test_two_way_estimates_match_reference(spark, sweeps):
    rng = random.Random(7)
    values = [0, 0, 1, 40, 10**10]
    matrices = [
        {
            cell: rng.choice(values[:num_values])
            for cell in product(range(9), range(4))
            if rng.random() < density
        }
        for num_values, density in product([1, 3, 4, 5], [0.2, 0.6, 1.0])
    ]
    observed = [
        (g, *cell, v) for g, matrix in enumerate(matrices) for cell, v in matrix.items()
    ]
    cells_df = make_df(spark, "g int, r long, c long, v long", observed)
    actual = {
        (g, r, c): v
        for g, r, c, v in estimate_missing_cells(
            cells_df, ["g"], "r", "c", "v", sweeps
        ).collect()
    }
    expected = {
        (g, *cell): v
        for g, matrix in enumerate(matrices)
        for cell, v in reference_two_way_estimates(matrix, sweeps).items()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("count", [0, 1, 2, 101, 200])
def test_exact_median(spark, count):
    values = [random.Random(i % 70).random() for i in range(count)]
    df = make_df(spark, "value double", [(value,) for value in [*values, None]])
    assert ranking.exact_median(df, "value") == (
        statistics.median(values) if values else None
    )
