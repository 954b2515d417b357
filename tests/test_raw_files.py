"""Raw CSV and JSON files can be read as input tables. All test files are synthetic."""

import json
from datetime import datetime
from pathlib import PurePath

import pytest

from tests import made_up
from tests.expected import assert_same_rows
from tests.sizes import as_if_huge
from tillwatch.plans import datasets, ingest
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.sources.catalog import read_table


def test_history_csv_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "till_transactions.csv").write_bytes(
        b"timestamp,shop,transaction_id,cashier_id,item_count,total_amount\r\n"
        b'2025-03-09 02:30:00,north,T1,"C,1",3.0,1.5\r\n'
        b'2025-03-09 02:30:00.25,north,T2,"",,inf\r\n'
    )
    rows = sorted(read_table(spark, tmp_path, "till_transactions").collect())
    assert [row[:6] for row in rows] == [
        ("T1", "C,1", datetime(2025, 3, 9, 2, 30), 3, 1.5, None),
        ("T2", "", datetime(2025, 3, 9, 2, 30, 0, 250_000), None, float("inf"), None),
    ]


def test_malformed_history_csv_fails_the_job(spark, tmp_path):
    (tmp_path / "till_transactions.csv").write_text(
        "transaction_id,timestamp\nT1,noon\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_table(spark, tmp_path, "till_transactions").collect()


def test_time_split_outputs_round_trip_as_inputs(spark, odd_shop, tmp_path):
    split_df = datasets.split_history_and_live(spark, odd_shop, tmp_path)
    reloaded = {
        "history": read_table(spark, tmp_path, "till_transactions"),
        "live": ingest.load_live_files(spark, tmp_path).select(
            *TRANSACTION_SCHEMA.names
        ),
    }
    for dest, df in reloaded.items():
        assert_same_rows(
            df, split_df.filter(split_df.destination == dest).drop("destination")
        )


def test_export_lines_are_numbered_across_file_splits(spark, tmp_path):
    spark = as_if_huge(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    files = {
        "long.csv": [f"line {i}\r" if i % 9 else "" for i in range(300)],
        "short.csv": ["x"],
    }
    (tmp_path / "till_exports").mkdir()
    for name, lines in files.items():
        (tmp_path / "till_exports" / name).write_bytes("\n".join([*lines, ""]).encode())
    rows = read_table(spark, tmp_path, "till_export_lines").collect()
    assert sorted(
        (PurePath(name).name, line_no, text) for name, line_no, text in rows
    ) == [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]


@pytest.mark.parametrize("cashier, is_split", [("a,b", True), ("a\nb", False)])
def test_large_history_csv_is_split_unless_multiline(
    spark, tmp_path, cashier, is_split
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = ["transaction_id,cashier_id", *(f'T{i:03},"{cashier}"' for i in range(300))]
    (tmp_path / "till_transactions.csv").write_text("\n".join(lines))
    df = read_table(spark, tmp_path, "till_transactions").select(
        "transaction_id", "cashier_id"
    )
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert sorted(df.collect()) == [(f"T{i:03}", cashier) for i in range(300)]


def test_large_json_lines_file_is_read_in_chunks(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
    (tmp_path / "live_json").mkdir()
    lines = (json.dumps({"transaction_id": f"T{i}"}) + "\n" for i in range(10_002))
    (tmp_path / "live_json" / "day").write_text("".join(lines))
    rows = ingest.load_live_files(spark, tmp_path).collect()
    assert sorted((PurePath(row[0]).name, *row[1:3]) for row in rows) == [
        ("day#10001" if i >= 10_000 else "day", i % 10_000, f"T{i}")
        for i in range(10_002)
    ]


def test_replay_files_are_loaded_from_a_directory(spark, tmp_path):
    records = [made_up.to_file_record(made_up.make_sale(f"T{i}")) for i in range(3)]
    (tmp_path / "replay_files").mkdir()
    (tmp_path / "replay_files" / "whole.json").write_text(json.dumps(records, indent=2))
    (tmp_path / "replay_files" / "cut.json").write_text(json.dumps(records)[:-9])

    rows = ingest.load_live_files(spark, tmp_path, tmp_path).collect()
    assert sorted(row.transaction_id for row in rows) == ["T0", "T1", "T2"]
    [unreadable] = spark.read.parquet(str(tmp_path / "unreadable_files")).collect()
    assert unreadable.file_name.endswith("/cut.json")
