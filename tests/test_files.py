"""Tests for reading, writing and listing files."""

import os
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.odd_tables import TEXTS
from tests.support import (
    assert_rows,
    list_data_files,
    collect_rows,
    session_settings,
    utc,
)
from tillflow import filesystem
from tillflow.sources import files
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.listing import list_folders

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ZERO_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "0"}


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_csv_round_trips_strings_and_timestamps(spark, tmp_path, separator):
    timestamp = utc("2019-03-10 02:30:00.000001")
    rows = [(text, timestamp, text) for text in [*TEXTS, "\r", "\x00", '\\"']] + [
        (None, None, None)
    ]
    schema = "first string, time timestamp, last string"
    files.write_csv(
        create_inline_dataframe(spark, rows, schema), str(tmp_path), separator=separator
    )
    result_df = files.read_csv(spark, str(tmp_path), schema, separator=separator)
    assert_rows(
        result_df, [(first or None, time, last or None) for first, time, last in rows]
    )


@pytest.mark.parametrize("last_value", ["x,y", "x\ny", "x\ry"])
def test_large_csv_with_quoted_delimiters_is_split_across_partitions(
    spark, tmp_path, last_value
):
    values = [f"value {number}" for number in range(1_000)] + [last_value]
    (tmp_path / "large.csv").write_text(
        "n,v\n" + "".join(f'1,"{v}"\n' for v in values), newline=""
    )
    (tmp_path / "small.csv").write_text('n,v\n2,"a\nb"\n')
    with session_settings(spark, SMALL_SPLITS_CONF | NO_COALESCE_CONF):
        result_df = files.read_csv(spark, str(tmp_path), with_file_name=True)
        assert_rows(
            result_df,
            [("large.csv", "1", v) for v in values] + [("small.csv", "2", "a\nb")],
        )
        assert (
            max(
                Counter(collect_rows(result_df.select(F.spark_partition_id()))).values()
            )
            < 600
        )


@pytest.mark.parametrize("settings", [{}, {"spark.sql.files.maxPartitionBytes": "150"}])
def test_csv_records_are_independent_of_split_boundaries(spark, tmp_path, settings):
    rng = random.Random(0)
    text = '\r\nn,v\r\n1,x\ry\n2,12.5\r\n\n \n3,5" tall\nn,v\n'
    rows = [("1", "x\ry"), ("2", "12.5"), (" ", None), ("3", '5" tall'), ("n", "v")]
    for _ in range(150):
        rows.append(
            ["".join(rng.choices('a,"\n\n\r', k=rng.choice([1, 3, 30]))) for _ in "nv"]
        )
        quoted = ['"' + value.replace('"', '""') + '"' for value in rows[-1]]
        text += ",".join(quoted) + rng.choice(["\n", "\r\n", "\n\n"])
    (tmp_path / "mixed.csv").write_text(text + '4,"' + "line\n" * 200 + '"', newline="")
    (tmp_path / "plain.csv").write_text("n,v\r\n5,a\r\n\r\n6,b\n", newline="")
    with session_settings(spark, settings):
        result_df = files.read_csv(spark, str(tmp_path), "n string, v string")
        assert_rows(result_df, [*rows, ("4", "line\n" * 200), ("5", "a"), ("6", "b")])


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",price,customer\n1,2.55,17850\n")
    (tmp_path / "b.csv").write_text(",Customer,Price\n2,13047,3.39\n")
    result_df = files.read_csv(spark, str(tmp_path)).select("_c0", "price", "customer")
    assert_rows(result_df, [("1", "2.55", "17850"), ("2", "3.39", "13047")])
    (tmp_path / "c.csv").write_text(",price,country\n3,1.00,Peru\n")
    with pytest.raises(AnalysisException, match="customer"):
        files.read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("pattern", ["", "/*", "/*.{txt,log}"])
def test_reads_hidden_files_and_names_with_special_characters(spark, tmp_path, pattern):
    names = ["a.txt", "_b.txt", ".c.txt", "notes 10:30 +%41.txt", "~escaped~1~d.txt"]
    for name in [*names, "_SUCCESS"]:
        (tmp_path / name).write_text("header\nline\n")
    (tmp_path / "_temporary").mkdir()
    lines_df = files.read_lines(spark, f"{tmp_path}{pattern}").where(
        "line_text = 'line'"
    )
    csv_df = files.read_csv(spark, f"{tmp_path}{pattern}", with_file_name=True)
    for result_df in (lines_df, csv_df):
        assert_rows(result_df, [(name, "line") for name in names])


def test_read_lines_splits_only_on_line_feeds(spark, tmp_path):
    (tmp_path / "relevé 1+%41.txt").write_bytes(b"a\rb\n\n c \n")
    (tmp_path / "other.log").write_text("not matched\n")
    result_df = files.read_lines(spark, f"{tmp_path}/*.txt")
    assert_rows(result_df, [("relevé 1+%41.txt", line) for line in ("a\rb", "", " c ")])


@pytest.mark.parametrize(("single_file", "file_count"), [(True, 1), (False, 3)])
def test_write_lines_respects_single_file_option(
    spark, tmp_path, single_file, file_count
):
    lines_df = spark.range(0, 9, 1, 3).select(F.col("id").cast("string"))
    files.write_lines(lines_df, f"{tmp_path}/out", single_file=single_file)
    assert len(list_data_files(tmp_path)) == file_count
    assert_rows(
        files.read_lines(spark, f"{tmp_path}/out").drop("file_name"),
        collect_rows(lines_df),
    )


def test_write_orc_adds_bloom_filters(spark, tmp_path):
    df = spark.range(0, 5_000, 1, 1).select(F.col("id").cast("string").alias("the key"))
    files.write_orc(df, f"{tmp_path}/plain")
    files.write_orc(df, f"{tmp_path}/bloom", bloom_filter_columns=["the key"])
    plain_size, bloom_size = (
        list_data_files(tmp_path / name)[0].stat().st_size
        for name in ("plain", "bloom")
    )
    assert bloom_size > plain_size + 1_000
    assert_rows(spark.read.orc(f"{tmp_path}/bloom"), collect_rows(df))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_listing_includes_empty_and_hidden_files(spark, tmp_path, scheme):
    sizes = {("in é", "a b.csv"): 3, ("in é", "_SUCCESS"): 0, ("out", ".hidden"): 1}
    for (folder, name), size in sizes.items():
        path = tmp_path / folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(b"x" * size)
        os.utime(path, (0, utc("2020-04-09 10:00").timestamp()))
    (tmp_path / "nothing here").mkdir()
    expected = [
        (
            folder,
            name,
            size,
            f"file:{tmp_path}/{folder}/{name}",
            utc("2020-04-09 10:00"),
        )
        for (folder, name), size in sizes.items()
    ]
    assert_rows(list_folders(spark, f"{scheme}{tmp_path}"), expected)


def test_large_folder_listing_is_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "busy" / "no file").mkdir(parents=True)
    expected = [(f"{number}.csv", number % 7) for number in range(2500)]
    for name, size in expected:
        (tmp_path / "busy" / name).write_bytes(b"x" * size)
    listing_df = list_folders(spark, str(tmp_path))
    assert_rows(listing_df.select("file_name", "size_bytes"), expected)
    num_partitions = listing_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_atomic_folder_cleans_up_on_failure(spark, tmp_path):
    with pytest.raises(KeyError), filesystem.atomic_folder(
        spark, f"{tmp_path}/new"
    ) as staging_dir:
        filesystem.write_text(spark, f"{staging_dir}/half", "written")
        raise KeyError
    assert not (tmp_path / "new").exists()
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_move_does_not_overwrite_destination(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        filesystem.move(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert filesystem.read_text(spark, f"{tmp_path}/b") == "b"


def test_scratch_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with filesystem.scratch_folder(spark, "test") as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        filesystem.write_text(spark, f"{folder}/note", "é")
    assert not Path(folder).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        filesystem.new_work_folder(session, "test")
