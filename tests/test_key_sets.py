"""KeySet filtering is exact and shuffles few rows beyond those that match."""

from pyspark.sql.functions import col, format_string, when

from tests.expected import assert_same_rows
from tests.sizes import parametrize_by_size
from tillwatch.operators.lookups import KeySet


def _rows(spark, *range_args: int):
    key = when(col("id") % 1000 > 0, format_string("T%d", col("id") % 19_000))
    return spark.range(*range_args).withColumn("key", key)


@parametrize_by_size
def test_matches_semi_and_anti_joins_even_with_saturated_filter(spark, sized):
    spark = sized(spark)
    df = _rows(spark, 20_000)
    for keys_df in (_rows(spark, 0, 20_000, 4), _rows(spark, 0)):
        keys = KeySet(keys_df, "key")
        for actual_df, how in (
            (keys.matching(df), "left_semi"),
            (keys.others(df), "left_anti"),
        ):
            assert_same_rows(
                actual_df, df.join(keys_df, "key", how).select(*df.columns)
            )


def test_prefilter_drops_most_unmatched_rows_before_shuffle(spark, capsys):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = KeySet(_rows(spark, 0, 18_000, 2), "key")
    assert keys._candidates(_rows(spark, 1, 18_000, 2)).count() < 0.02 * 9000
    for filter_rows in (keys.matching, keys.others):
        filter_rows(_rows(spark, 20_000)).explain()
        join_subplan = capsys.readouterr().out.partition("SortMergeJoin")[2]
        assert (
            "BroadcastHashJoin"
            in join_subplan.partition("Exchange hashpartitioning")[2]
        )
