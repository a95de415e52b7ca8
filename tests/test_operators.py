"""Tests for the general-purpose operators against brute-force results."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
    collect_task_metrics,
    utc,
)
from tillflow.operators import layout
from tillflow.operators.diff import bag_difference
from tillflow.operators.frequent_words import find_frequent_words
from tillflow.operators.gaps import find_gaps
from tillflow.operators.groups import latest_per_key, top_n_per_key
from tillflow.operators.joins import (
    null_safe_left_join,
    broadcast_if_small,
    can_hash_join,
    count_by,
    hash_join,
    salted_join,
)
from tillflow.operators.json_messages import json_object, with_parsed_message
from tillflow.operators.numbering import dense_numbers, repeat_rows
from tillflow.sources.inline import create_inline_dataframe

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, num_rows=30_000):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, num_rows, 1, 12).withColumn("key", key)


def max_partition_size(df) -> int:
    sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values())


def test_null_safe_left_join_matches_null_keys_and_keeps_all_rows(spark):
    left_df = create_inline_dataframe(
        spark, [("a",), ("a",), (None,), ("",)], "key string"
    )
    right_df = create_inline_dataframe(
        spark, [("a", 1), (None, 2)], "key string, figure int"
    )
    assert_rows(
        null_safe_left_join(left_df, right_df, ["key"]),
        [("a", 1), ("a", 1), (None, 2), ("", None)],
    )


def test_null_safe_left_join_supports_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    df = make_skewed_df(spark).withColumn("padding", F.md5(F.col("id").cast("string")))
    with session_settings(spark, SHUFFLE_JOIN_CONF | skew_join_conf):
        assert (
            max_partition_size(
                null_safe_left_join(df, count_by(df, ["key"], "n"), ["key"])
            )
            < 5_000
        )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    large_df = make_skewed_df(spark).union(
        create_inline_dataframe(spark, [(-1, None)], "id bigint, key bigint")
    )
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-5, "e")]
    small_df = create_inline_dataframe(spark, lookup_rows, "key bigint, partner string")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(
            large_df, small_df, "key", salt_by="id", rows_per_shard=1_000
        )
        assert_rows(joined_df, collect_rows(large_df.join(small_df, "key")))
        assert max_partition_size(joined_df) < 10_000


def test_hash_join_avoids_sort_and_supports_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    large_df = make_skewed_df(spark).withColumn(
        "padding", F.md5(F.col("id").cast("string"))
    )
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-5, "e")]
    small_df = create_inline_dataframe(spark, lookup_rows, "key bigint, partner string")
    with session_settings(spark, SHUFFLE_JOIN_CONF | skew_join_conf):
        joined_df = hash_join(large_df, small_df, "key")
        assert_rows(joined_df, collect_rows(large_df.join(small_df, "key")))
        assert "Sort" not in get_executed_plan(joined_df)
        assert max_partition_size(joined_df) < 5_000


def test_can_hash_join_requires_smaller_build_side_with_bounded_partitions(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(10**8)
    assert not can_hash_join(large_df, small_df)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert can_hash_join(large_df, small_df)
        assert not can_hash_join(small_df, large_df)


def test_only_small_scans_are_repartitioned(spark):
    small_df, large_df = (
        spark.range(0, num_rows, 1, 1) for num_rows in (10**5, 10**12)
    )
    num_partitions = layout.repartition_small_scan(small_df).rdd.getNumPartitions()
    assert num_partitions == min(3, spark.sparkContext.defaultParallelism)
    assert layout.repartition_small_scan(large_df) is large_df


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", "old", 1), ("a", None, 2), (None, "only", 1)]
    df = create_inline_dataframe(spark, rows, "key string, value string, version int")
    assert_rows(latest_per_key(df, ["key"], ["version"]), rows[1:])


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(make_skewed_df(spark, 30), ["key"], [F.desc("id")], 2)
    assert_rows(top_df.where("key = 0"), [(27, 0, 1), (24, 0, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_bag_difference_counts_duplicates_and_distinguishes_null_from_empty(spark):
    left_df = create_inline_dataframe(
        spark, [("a",), ("a",), (None,), ("",)], "value string"
    )
    right_df = create_inline_dataframe(spark, [("a",), (None,), ("b",)], "value string")
    assert_rows(
        bag_difference(left_df, right_df), [("a", 2, 1), ("", 1, 0), ("b", 0, 1)]
    )
    assert bag_difference(left_df, left_df).isEmpty()


@pytest.mark.parametrize(
    "schema", ["other string", "value int", "value string, more int"]
)
def test_bag_difference_rejects_mismatched_schemas(spark, schema):
    with pytest.raises(ValueError, match="cannot compare"):
        bag_difference(
            create_inline_dataframe(spark, [], "value string"),
            create_inline_dataframe(spark, [], schema),
        )


def test_gaps_are_found_within_and_between_blocks(spark):
    rng = random.Random(3)
    boundaries = [0, 64, 2**22, 2**23, 2**43, 2**44, -(2**43), 2**63 - 8, 8 - 2**63]
    rows = [
        (key, boundary + rng.randint(-8, 7))
        for key in ("a", None)
        for boundary in boundaries * 9
    ]
    rows += [("a", value) for value in range(1_000, 1_400) if value != 1_216]
    expected = [
        (key, low + 1, high)
        for key in ("a", None)
        for low, high in pairwise(
            sorted(value for row_key, value in rows if row_key == key)
        )
        if high - low > 1
    ]
    df = create_inline_dataframe(
        spark, [*rows, ("a", None), ("alone", 5)], "key string, value bigint"
    )
    assert_rows(find_gaps(df, ["key"], "value"), expected)


def test_dense_numbers_are_consecutive_from_zero_per_key(spark):
    df = spark.range(0, 1_000, 1, 7).withColumn(
        "key", F.least(F.col("id") % 9, F.lit(2))
    )
    with dense_numbers(df, "key", "number") as (numbered_df, counts):
        actual = collect_rows(numbered_df)
    assert counts == {0: 112, 1: 111, 2: 777}
    assert sorted(row_id for row_id, _, _ in actual) == list(range(1_000))
    for key, count in counts.items():
        assert sorted(
            number for _, row_key, number in actual if row_key == key
        ) == list(range(count))


def test_dense_numbers_write_tasks_use_no_execution_memory(spark, tmp_path):
    def run_numbering():
        df = spark.range(0, 20_000, 1, 2).withColumn("key", F.col("id") % 6)
        with dense_numbers(df, "key", "number") as (_, counts):
            assert sum(counts.values()) == 20_000

    tasks = collect_task_metrics(spark, run_numbering, tmp_path)
    write_tasks = [
        task for task in tasks if task["Output Metrics"]["Records Written"] == 10_000
    ]
    assert [task["Peak Execution Memory"] for task in write_tasks] == [0, 0]


@pytest.mark.parametrize(
    ("keys", "settings"),
    [
        (["", " ", "a", "A", "a/b=c", None], {}),
        ([str(number) for number in range(40)], {}),
        (["a", "a", "b"], {"spark.sql.files.maxRecordsPerFile": "1"}),
        ([], {}),
    ],
    ids=["odd keys", "many keys", "several files per task", "no rows"],
)
def test_dense_numbers_follow_input_order(spark, keys, settings):
    rows = [(key, value) for value in ("z", None, "", "z", "a", None) for key in keys]
    expected, expected_counts = [], Counter()
    for key, value in rows:
        if key is not None:
            expected.append((key, value, expected_counts[key]))
        expected_counts[key] += 1
    df = create_inline_dataframe(spark, rows, "key string, value string")
    with (
        session_settings(spark, settings),
        dense_numbers(df.coalesce(2), "key", "number") as (numbered_df, counts),
    ):
        assert_rows(numbered_df, expected)
    assert counts == expected_counts


def test_dense_numbers_continue_across_file_splits(spark):
    padding = F.sha2(F.col("id").cast("string"), 512).alias("padding")
    df = spark.range(0, 100_000, 1, 1).select("id", F.lit(0).alias("key"), padding)
    with (
        session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2MB"}),
        dense_numbers(df, "key", "number") as (numbered_df, _),
    ):
        assert numbered_df.where("number = id").count() == 100_000


def test_repeated_rows_are_sorted_and_evenly_partitioned(spark):
    counts = [("c", 1), ("b", 50_001), ("a", 0), (None, 2)]
    repeated_df = repeat_rows(
        create_inline_dataframe(spark, counts, "key string, n bigint"),
        "n",
        order=["key"],
    )
    assert collect_rows(repeated_df) == [(None,)] * 2 + [("b",)] * 50_001 + [("c",)]
    assert (
        max_partition_size(repeated_df)
        < 2 * 50_001 / spark.sparkContext.defaultParallelism
    )


def test_message_parsing_requires_single_complete_json_object(spark):
    # The malformed messages are synthetic test data.
    malformed = [
        None,
        "",
        "17",
        "null",
        "[]",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1} x',
        '{"n":1}{"n":2}',
    ]
    malformed += [
        '{"n":1},{"n":2}',
        '{"n":1}]',
        "{'n':1}",
        '{"n":1,}',
        '{"n":NaN}',
        '{"n":01}',
    ]
    cases = dict.fromkeys(malformed) | {
        ' {"n": 1, "s": "a", "more": [{}]}\n': (1, "a"),
        '{"n": "1", "s": 25}': (None, "25"),
        '{"n": 2147483648, "s": {"k": true}}': (None, '{"k":true}'),
        '{"n": 1.0, "S": "wrong case"}': (None, None),
    }
    records_df = create_inline_dataframe(
        spark, [(value,) for value in cases], "record_value string"
    )
    assert_rows(with_parsed_message(records_df, "n int, s string"), cases.items())


def test_message_parsing_preserves_numbers_in_string_fields_and_rejects_trailing_data(
    spark,
):
    tokens = ["12345678.5", "0.0001", "1.50", "1.5", "-0", "1e2", "1E+999", "7"]
    cases = {f'{{"n": 2.50, "id" : {token}}}': (token, 2.5) for token in tokens} | {
        '{"id": "1.0", "other": {"id": 2.00}}': ("1.0", None),
        '{"id": {"id": 2.5}}': ('{"id":2.5}', None),
        '{"id": 1.}': None,
        '{"id":"7"},null] junk': None,
        '{"id":"7"},{}] junk': None,
    }
    records_df = create_inline_dataframe(
        spark, [(text,) for text in cases], "record_value string"
    )
    assert_rows(with_parsed_message(records_df, "id string, n double"), cases.items())


def test_broadcast_hint_requires_measured_size_within_threshold(spark):
    small_df = layout.materialize(
        spark.range(1_000).withColumn("text", F.repeat(F.lit("x"), 1_000))
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        for max_bytes, expected in ((2_000_000, True), (500_000, False)):
            joined_df = spark.range(5).join(
                broadcast_if_small(small_df, max_bytes), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined_df)) == expected


def test_json_object_preserves_nulls_and_microseconds(spark):
    df = create_inline_dataframe(
        spark, [(None, utc("2020-04-09 10:00:00.000001"))], "n int, t timestamp"
    )
    assert_rows(
        df.select(json_object("*")), [('{"n":null,"t":"2020-04-09T10:00:00.000001Z"}',)]
    )


def test_find_frequent_words_meets_error_bound_in_single_pass(spark):
    rng = random.Random(5)
    texts = [
        "".join(
            f"w{int(rng.paretovariate(0.3))}{rng.choice('  \n')}" for _ in range(50)
        )
        for _ in range(400)
    ]
    exact_counts = Counter(word for text in texts for word in text.split())
    total = exact_counts.total()
    df = create_inline_dataframe(
        spark, [(text,) for text in [*texts, None, "", "  "]], "text string"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        frequent_df = find_frequent_words(
            df.coalesce(2), "text", support=0.02, error=0.01
        )
        actual = {
            word: (estimate, reported_total)
            for word, estimate, reported_total in collect_rows(frequent_df)
        }
        assert get_executed_plan(frequent_df).count("MapInArrow") == 1
    assert {
        word for word, count in exact_counts.items() if count >= 0.02 * total
    } <= actual.keys()
    for word, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert exact_counts[word] >= 0.01 * total
        assert 0 < exact_counts[word] - estimate <= 0.01 * total
