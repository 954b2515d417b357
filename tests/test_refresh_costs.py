"""Incremental refresh of rolling features limits partition scans without missing any rows."""

from tests import made_up
from tests.expected import assert_matches_sql, assert_same_rows, run_sql
from tests.sizes import parametrize_by_size
from tillwatch.functions.times import to_epoch_day
from tillwatch.operators.lookups import KeySet
from tillwatch.operators.trailing_hour import ROLLING_COUNTS
from tillwatch.plans import refresh, shared_sql
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Outputs

# Synthetic sales: two within the same hour on each of four days.
HISTORY = [
    made_up.make_sale(f"T{day}-{minute}", minute=600 + 1440 * day + minute)
    for day in range(4)
    for minute in (0, 5)
]


def _write_input_tables(data_dir, history: list[dict], feed: list[dict]):
    arrivals = [
        sale | {"arrival_id": arrival_id, "arrived_at": made_up.LIVE_START}
        for arrival_id, sale in enumerate(feed)
    ]
    made_up.write_table(data_dir, "till_transactions", history)
    return made_up.write_table(data_dir, "live_transactions", arrivals)


def test_stored_table_is_scanned_once_for_affected_windows(
    spark, tmp_path, monkeypatch
):
    reads_stored_table = []

    def materialize_spy(df):
        reads_stored_table.append(
            any("/rolling_features/" in path for path in df.inputFiles())
        )
        return materialize(df)

    monkeypatch.setattr(refresh, "materialize", materialize_spy)
    data_dir = _write_input_tables(
        tmp_path / "in", HISTORY, [HISTORY[2] | {"void_count": 9}]
    )
    changes_df = refresh.refresh_rolling_features(spark, data_dir, tmp_path)
    assert_matches_sql("refresh_rolling_features", changes_df, data_dir)
    # One scan each for already applied arrivals, superseded sales and affected windows.
    assert sum(reads_stored_table) == 3


def test_upsert_looks_up_keys_only_in_partitions_without_new_rows(
    spark, tmp_path, monkeypatch
):
    original_matching = KeySet.matching
    scanned_ids = []

    def matching_spy(keys, df):
        scanned_ids.extend(row.transaction_id for row in df.collect())
        return original_matching(keys, df)

    monkeypatch.setattr(KeySet, "matching", matching_spy)
    table = Outputs(spark, tmp_path).partitioned("sales", to_epoch_day("txn_ts"))
    same_id_on_last_day = HISTORY[7] | {"transaction_id": "T1-0"}
    table.replace(
        spark.createDataFrame([*HISTORY, same_id_on_last_day], TRANSACTION_SCHEMA)
    )
    updated = HISTORY[2] | {"txn_ts": HISTORY[0]["txn_ts"]}
    table.upsert(spark.createDataFrame([updated], TRANSACTION_SCHEMA), "transaction_id")

    expected_df = spark.createDataFrame(
        [*HISTORY[:2], updated, *HISTORY[3:]], TRANSACTION_SCHEMA
    )
    assert_same_rows(table.read(), expected_df)
    assert {transaction_id[:2] for transaction_id in scanned_ids} == {"T1", "T2", "T3"}


@parametrize_by_size
def test_refresh_handles_duplicates_and_null_cashier_or_timestamp_changes(
    spark, tmp_path, sized
):
    incomplete = [
        made_up.make_sale("no time", txn_ts=None),
        made_up.make_sale("no cashier", None, 600),
    ]
    feed = [
        HISTORY[2] | {"txn_ts": None},
        HISTORY[4] | {"cashier_id": None},
        made_up.make_sale("no time", minute=601, void_count=None),
        made_up.make_sale("no cashier", minute=602),
    ]
    data_dir = _write_input_tables(
        tmp_path / "in", 2 * (HISTORY + incomplete), 2 * feed
    )
    changes_df = refresh.refresh_rolling_features(sized(spark), data_dir, tmp_path)
    assert_matches_sql("refresh_rolling_features", changes_df, data_dir)

    columns = ["transaction_id", *ROLLING_COUNTS]
    rebuild_sql = f"""WITH {shared_sql.CURRENT_SALES}
                  SELECT {", ".join(columns)} FROM {shared_sql.with_rolling_features("current_sales")}"""
    stored_df = Outputs(spark, tmp_path).partitioned("rolling_features").read()
    assert_same_rows(stored_df.select(*columns), run_sql(data_dir, rebuild_sql))


def test_feed_populates_an_empty_table(spark, tmp_path):
    data_dir = _write_input_tables(tmp_path / "in", [], HISTORY)
    changes_df = refresh.refresh_rolling_features(spark, data_dir, tmp_path)
    assert_matches_sql("refresh_rolling_features", changes_df, data_dir)
    assert Outputs(spark, tmp_path).partitioned(
        "rolling_features"
    ).read().count() == len(HISTORY)
