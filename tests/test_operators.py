"""Tests that compare the skew-resistant operators with their naive equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.support import assert_results_equal, create_df, collect_sorted_rows
from tripledger.operators.fuzzy import find_nearest_names
from tripledger.operators.joins import (
    BROADCAST_SETTING,
    fits_broadcast,
    lookup,
    with_totals,
)
from tripledger.operators.lineage import measure
from tripledger.operators.ordered import (
    OrderedGroups,
    max_before,
    next_row,
    previous_row,
    scan_all,
    sum_before,
)
from tripledger.operators.sampling import sample_one_in
from tripledger.operators.skew import HotKeys
from tripledger.session import settings

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed data with long runs of null values. Key 7 has half the rows, key 9 a sixth."""
    position = F.col("id")
    key = (
        F.when(position % 2 == 0, 7)
        .when(position % 6 == 1, 9)
        .otherwise(position % 500)
    )
    value = F.when(position % 3000 > 1500, F.hash(position) % 100)
    return spark.range(NUM_ROWS).select(
        key.alias("key"), position.alias("at"), value.alias("value")
    )


def max_rows_per_task(df: DataFrame) -> int:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values())


@pytest.mark.usefixtures("as_if_large")
def test_detects_hot_keys_above_per_task_threshold(skewed):
    hot_keys = {
        row.key for row in skewed.filter(HotKeys.of(skewed, ["key"]).is_hot()).collect()
    }
    assert {7, 9} <= hot_keys and len(hot_keys) < 10


def test_small_table_has_no_hot_keys(skewed):
    assert not HotKeys.of(skewed, ["key"])
    assert not HotKeys.of(skewed.limit(0), ["key"])


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    narrow, wide = (
        measure(create_df(spark, "text STRING", [("x" * n,)])) for n in (10, 2000)
    )
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        assert fits_broadcast(narrow) and not fits_broadcast(wide)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    input_df = skewed.withColumn("key", F.nullif("key", F.lit(9)))
    lookup_df = create_df(
        spark, "key INT, fact STRING", [(7, "a"), (7, "b"), (3, "c"), (None, "d")]
    )
    assert_results_equal(
        lookup(input_df, lookup_df, ["key"], how), input_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_reduces_skew(spark, skewed):
    lookup_df = create_df(spark, "key BIGINT, fact STRING", [(7, "a")])
    assert max_rows_per_task(skewed.join(lookup_df, "key", "left")) > NUM_ROWS / 2
    assert max_rows_per_task(lookup(skewed, lookup_df, ["key"])) < NUM_ROWS / 3


@pytest.mark.usefixtures("as_if_large")
def test_ordered_scans_match_window_functions_and_reduce_skew(skewed):
    value = F.col("value")
    actual_df = (
        OrderedGroups.of(skewed.union(skewed), "key", ["at"])
        .scan(total=sum_before(value), most=max_before(value))
        .scan(before=previous_row("total"), after=next_row("value"))
        .rows()
    )
    key_window = Window.partitionBy("key").orderBy("at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "total": F.zeroifnull(F.sum(value).over(preceding_window)),
            "most": F.max(value).over(preceding_window),
        }
    )
    lag_col = F.lag(F.struct("total")).over(key_window)
    lead_col = F.lead(F.struct("value")).over(key_window)
    expected_df = expected_df.withColumns({"before": lag_col, "after": lead_col})
    string_casts = {name: F.col(name).cast("string") for name in ("before", "after")}
    assert_results_equal(
        actual_df.withColumns(string_casts), expected_df.withColumns(string_casts)
    )
    assert max_rows_per_task(actual_df.select("total")) < NUM_ROWS / 3


@pytest.mark.usefixtures("as_if_large")
def test_scan_all_assigns_global_row_numbers(skewed):
    numbered_df = scan_all(skewed, ["at"], ahead=sum_before(F.lit(1)))
    assert collect_sorted_rows(numbered_df.select("at", "ahead")) == [
        (n, n) for n in range(NUM_ROWS)
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_find_nearest_names_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abã🚕"
    lengths = [0, 1, 2, 3, 4, 5, 7, 11, 46, 47, 48, 49, 50, 51, 70] * 2
    names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    def add_typos(text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "x", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    texts = {
        add_typos(name, num_edits)
        for name in names
        for num_edits in (0, 1, 2, 2, 3, 3, 4)
    }
    best_matches = {
        text: min(
            (edit_distance(text, name), name_id) for name_id, name in enumerate(names)
        )
        for text in texts
    }
    actual_df = find_nearest_names(
        create_df(spark, "text STRING", [(text,) for text in texts]),
        create_df(spark, "name_id BIGINT, name STRING", enumerate(names)),
        max_edits,
    )
    expected = [
        (text, *match) for text, match in best_matches.items() if match[0] <= max_edits
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_stratified_sample_selects_lowest_hashes_per_group(spark):
    group_col = (
        F.when(F.col("id") < 52, F.least("id", F.lit(1))).otherwise(2).alias("group")
    )
    input_df = spark.range(300_052).select("id", group_col)
    hash_window = Window.partitionBy("group").orderBy(F.xxhash64(F.lit(5), "id"))
    group_size = F.count("*").over(Window.partitionBy("group"))
    ranked_df = input_df.withColumns(
        {"population": group_size, "place": F.row_number().over(hash_window)}
    )
    expected_df = ranked_df.filter(
        F.col("place") <= F.ceil(F.col("population") / 50)
    ).drop("place")
    assert_results_equal(
        sample_one_in(input_df.repartition(5), "group", "id", one_in=50, seed=5),
        expected_df,
    )


@pytest.mark.usefixtures("as_if_large")
def test_with_totals_matches_plain_joins_and_reduces_skew(skewed):
    input_df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    fine_aggs = {"alike": F.count("*")}
    coarse_aggs = {"most_alike": F.max("alike"), "sum_at": F.sum("at")}
    levels = [(["key", "value"], fine_aggs), (["key"], coarse_aggs)]
    expected_df = input_df
    for keys, aggs in levels:
        totals_df = expected_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        expected_df = expected_df.join(totals_df, keys, "left")
    actual_df = with_totals(input_df, *levels)
    assert_results_equal(actual_df, expected_df.select(*actual_df.columns))
    assert max_rows_per_task(actual_df) < NUM_ROWS / 4
