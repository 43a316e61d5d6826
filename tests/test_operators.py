"""Tests for generic DataFrame operators, using brute-force references and skewed input."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from leadledger.errors import MissingColumnsError
from leadledger.operators import columns, joins, merge, ranking
from leadledger.operators.chains import solve_absorbing_chain
from leadledger.operators.components import find_connected_components
from leadledger.operators.sequences import with_lag
from leadledger.schemas import Table
from leadledger.sources.scratch import materialize
from tests.building import collect_by_key, make_df, values
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 1, a third null, and the rest unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key bigint, name string", (1, "a"), (1, "b"), (5, "c"), (None, "d")
    )
    joined_df = joins.skew_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("without_broadcasts")
def test_skew_join_distributes_hot_keys_across_partitions(spark, skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(30_000).groupBy(col("id").alias("key")).count()
    partition_ids_df = joins.skew_join(skewed, lookup_df, ["key"], ["id"]).select(
        spark_partition_id(), "count"
    )
    assert (
        max(Counter(row[0] for row in partition_ids_df.collect()).values()) < 30_000 / 5
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_two_sided_skew_join_distributes_right_side_hot_keys(spark, skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = make_df(spark, "key bigint, id bigint", (1, -1), (5, -2), (6, -3), (None, -4))
    left, right = (
        materialize(x, "side") for x in (df, skewed.withColumnRenamed("id", "card"))
    )
    joined_df = joins.two_sided_skew_join(left, right, ["key"], ["_metadata.row_index"])
    rows_with_partition = joined_df.select("*", spark_partition_id()).collect()
    assert_same_rows(
        (row[:-1] for row in rows_with_partition),
        left.join(right, "key", "left").collect(),
    )
    assert max(Counter(row[-1] for row in rows_with_partition).values()) < 10_000 / 3


def test_oversized_lookup_table_is_not_broadcast(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    lookup_df = make_df(spark, "key bigint, name string", (1, "a"))
    joined_df = joins.broadcast_join(skewed, lookup_df, ["key"], ["id"])
    assert "broadcast" not in joined_df._jdf.queryExecution().analyzed().toString()
    assert joined_df.filter("name = 'a'").count() == 10_000


def test_compare_totals_distinguishes_null_measures_from_missing_rows(spark):
    left = make_df(spark, "k string, n bigint", ("a", 1), ("a", 2), (None, None))
    right = make_df(spark, "k string, n bigint", (None, 5), ("b", 7))
    totals_df = joins.compare_totals({"l": left, "r": right}, ["k"], ["n"])
    assert values(totals_df) == [(None, 0, 5), ("a", 3, None), ("b", None, 7)]


def test_latest_per_key_is_independent_of_row_order(spark):
    rows = [
        (1, None, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, None),
        (1, 1, "z"),
        (2, None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        versions_df = make_df(
            spark, "id bigint, time bigint, note string", *ordered_rows
        )
        latest_df = ranking.latest_per_key(versions_df, ["id"], ["time"])
        assert values(latest_df) == [(1, 2, "b"), (2, None, None)]


def test_upsert_overwrites_with_nulls_and_preserves_target_only_columns(spark):
    target_df = make_df(
        spark, "id bigint, name string, own string", (1, "x", "p"), (2, "y", "q")
    )
    updates_df = make_df(spark, "id bigint, name string", (1, None), (3, "z"))
    merged_df = merge.upsert_rows(target_df, updates_df, ["id"])
    assert values(merged_df) == [(1, None, "p"), (2, "y", "q"), (3, "z", None)]


def test_patch_ignores_nulls_and_applies_defaults_only_to_new_rows(spark):
    schema = "id bigint, name string, clicks bigint"
    target_df = make_df(spark, schema, (1, "x", None), (2, "y", 5))
    patches_df = make_df(spark, schema, (1, None, None), (2, "", None), (3, None, None))
    merged_df = merge.patch_rows(target_df, patches_df, ["id"], {"clicks": lit(0)})
    assert values(merged_df) == [(1, "x", None), (2, "", 5), (3, None, 0)]


def test_slice_without_replacement_rows_is_deleted(spark):
    target_df = make_df(spark, "id bigint, day int", (1, 1), (2, 2), (3, 3))
    updates_df = make_df(spark, "id bigint, day int", (9, 1))
    slices_df = make_df(spark, "day int", (1,), (2,))
    assert values(merge.replace_slices(target_df, updates_df, slices_df, ["id"])) == [
        (3, 3),
        (9, 1),
    ]


def test_evolve_schema_casts_adds_and_preserves_columns(spark):
    original_df = make_df(spark, "note string, id bigint", ("mine", 7))
    table = Table("t", {"id": "string", "n": "bigint", "label": "string"})
    evolved_df = columns.evolve_schema(
        original_df, table, {"n": lit(0), "id": lit("unused")}
    )
    assert evolved_df.columns == ["id", "n", "label", "note"]
    assert values(evolved_df) == [("7", 0, None, "mine")]


def test_nan_becomes_null(spark):
    cleaned_df = columns.nan_to_null(
        make_df(spark, "x double", (float("nan"),), (1.5,))
    )
    assert values(cleaned_df, "x") == [None, 1.5]


def test_error_lists_missing_columns():
    with pytest.raises(MissingColumnsError, match="leads lacks the columns a, c"):
        columns.require_columns("leads", ["b"], ["c", "a", "b"])


def test_lag_crosses_partition_boundaries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    keys = [rng.choice([5, 5, 5, rng.randrange(12)]) for _ in range(200)]
    rows = [(key, i, rng.choice(["a", "b", None])) for i, key in enumerate(keys)]
    expected, last_by_key = [], {}
    for key, i, value in rows:
        expected.append((key, i, value, last_by_key.get(key)))
        last_by_key[key] = value
    shuffled_df = make_df(
        spark, "key bigint, i bigint, value string", *rng.sample(rows, len(rows))
    )
    assert_same_rows(
        with_lag(shuffled_df, "key", ["i"], "value", "before").collect(), expected
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    star = [(999, leaf) for leaf in range(200, 240)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
        (-4, 4),
    ]
    expected = {
        **dict.fromkeys(range(101, 160), 100),
        **dict.fromkeys([*range(201, 240), 999], 200),
    }
    roots_df = find_connected_components(
        make_df(spark, "a bigint, b bigint", *edges), "a", "b"
    )
    assert collect_by_key(roots_df, "node", "root") == expected | {2: 1, 3: 1, 4: -4}


def assert_equals_dense_solution(spark, counts, block_states):
    states = sorted({origin for origin, _ in counts})
    state_index = {state: i for i, state in enumerate([*states, "GOAL", None])}
    transition_matrix = np.zeros((len(states), len(state_index)))
    for (origin, target), count in counts.items():
        transition_matrix[state_index[origin], state_index[target]] = count
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    fundamental_matrix = np.linalg.inv(np.eye(len(states)) - transition_matrix[:, :-2])
    expected = zip(
        states,
        fundamental_matrix.diagonal().tolist(),
        (fundamental_matrix @ transition_matrix[:, -2]).tolist(),
    )

    rows = ((*transition, count) for transition, count in counts.items())
    transitions_df = make_df(spark, "origin string, target string, count bigint", *rows)
    assert_same_rows(
        solve_absorbing_chain(transitions_df, "GOAL", block_states).collect(), expected
    )


@pytest.mark.parametrize("block_states", [100, 4])
def test_chain_solution_is_independent_of_final_block_size(spark, block_states):
    rng, states = random.Random(3), list("abcdefgh")
    counts = {(a, b): rng.randint(1, 9) for a in states for b in rng.sample(states, 3)}
    counts |= {(a, None): 4 for a in states} | {(a, "GOAL"): 3 for a in states[::2]}
    assert_equals_dense_solution(spark, counts, block_states)


def test_solves_large_sparse_chain_without_materializing_all_state_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    counts = Counter()
    materialized_sizes = []
    rare_states = [f"rare {number}" for number in range(2_000)]
    for source in rare_states:
        target = rng.choice(rare_states if rng.random() < 0.5 else "abcde")
        path = [rng.choice("abcde"), source, target, rng.choice("abcde")]
        counts.update(pairwise([*path, rng.choice(["GOAL", None])]))

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        materialized_sizes.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "leadledger.operators.chains.materialize", materialize_and_count
    )
    assert_equals_dense_solution(spark, counts, block_states=100)
    assert max(materialized_sizes) < 3 * len(counts)
