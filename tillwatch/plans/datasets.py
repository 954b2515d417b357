"""Jobs that profile, split, sample and renumber the transaction history."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    repeat,
    try_divide,
    when,
)

from tillwatch.errors import JobError
from tillwatch.functions.numbers import zero_if_null
from tillwatch.operators import splits
from tillwatch.operators.features import is_labelled, with_finite_measures
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.slices import with_row_number
from tillwatch.schemas import FILE_FIELDS
from tillwatch.scratch import materialize
from tillwatch.session import concurrently
from tillwatch.sources.catalog import read_table
from tillwatch.sources.formats import CSV, JSON_LINES, FileFormat
from tillwatch.sources.tables import Outputs

__all__ = [
    "profile_transactions",
    "split_history_and_live",
    "stratified_train_test_split",
    "preview_split_sizes",
    "disjoint_audit_samples",
    "renumber_transactions",
]

# Standard ID formats as (prefix, minimum number of digits).
TRANSACTION_ID_FORM = ("T", 6)
CASHIER_ID_FORM = ("C", 3)


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw history, including duplicates: row counts, class balance and maximums."""
    history = with_finite_measures(read_table(spark, data_dir, "till_transactions"))
    max_aliases = {
        name: f"max_{name}"
        for name in ("item_count", "total_amount", "weight_variance")
    }
    class_stats = history.groupBy("is_fraud").agg(
        count("*").alias("row_count"),
        count("weight_variance").alias("weights"),
        F.sum("weight_variance").alias("weight_sum"),
        *(F.max(name).alias(name) for name in max_aliases),
    )
    overall_stats = class_stats.agg(
        lit("all").alias("label_group"),
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("row_count", "weights", "weight_sum")
        ),
        *(F.max(name).alias(name) for name in max_aliases),
    )
    label = col("is_fraud")
    labelled_count = history.agg(count("is_fraud")).scalar()
    return class_stats.unionByName(overall_stats, allowMissingColumns=True).select(
        coalesce("label_group", label.cast("string"), lit("unlabelled")).alias(
            "label_group"
        ),
        "row_count",
        when(label.isNotNull(), try_divide("row_count", labelled_count)).alias(
            "class_share"
        ),
        try_divide("weight_sum", "weights").alias("mean_weight_variance"),
        *(col(name).alias(alias) for name, alias in max_aliases.items()),
    )


def split_history_and_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_share: Fraction = splits.HISTORY_FRACTION,
) -> DataFrame:
    """Split deduplicated sales by time: by default, the first 80% for training, the rest for replay.

    Overwrites ``history_csv`` and ``live_json``. Live records are sorted by time and their
    timestamps truncated to seconds. Reports both row counts and returns both splits as read back.
    """
    outputs = Outputs(spark, out_dir)
    if outputs.root == str(data_dir).rstrip("/"):
        raise JobError(
            "Write the split to its own folder, or later jobs would find two histories"
        )
    sales = with_finite_measures(read_table(spark, data_dir, "till_transactions"))
    is_live = splits.is_live(sales, history_share, repeats=True)
    observations = {"history": Observation(), "live": Observation()}

    def write_split(
        df: DataFrame, destination: str, file_format: FileFormat
    ) -> DataFrame:
        observed = df.observe(observations[destination], count("*").alias("rows"))
        table = outputs.snapshot(f"{destination}_{file_format.source}", file_format)
        stored = table.replace(observed.toDF(*FILE_FIELDS.values()))
        return stored.toDF(*FILE_FIELDS).withColumn("destination", lit(destination))

    live = (
        sales.filter(is_live)
        .distinct()
        .orderBy(asc_nulls_last("txn_ts"), "transaction_id")
    )
    stored_history, stored_live = concurrently(
        spark,
        lambda: write_split(sales.filter(~is_live).distinct(), "history", CSV),
        lambda: write_split(live, "live", JSON_LINES),
    )
    sizes = {
        f"{name}_rows": observation.get["rows"]
        for name, observation in observations.items()
    }
    outputs.report_counts(
        "time_split_sizes", {"total_rows": sum(sizes.values()), **sizes}
    )
    return stored_history.unionByName(stored_live)


def stratified_train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: Fraction = splits.HOLDOUT_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Hold out a reproducible random sample of each class (20% by default) for testing.

    Overwrites ``train_test_split`` and reports row counts by split and class.
    """
    labelled = read_table(spark, data_dir, "till_transactions").filter(is_labelled())
    labels = materialize(labelled.select("transaction_id", "is_fraud").distinct())
    split = when(splits.is_holdout(labels, test_share, seed), "test").otherwise("train")
    outputs = Outputs(spark, out_dir)
    stored = outputs.snapshot("train_test_split").replace(
        labels.withColumn("split_side", split)
    )
    outputs.report("split_sizes", stored.groupBy("split_side", "is_fraud").count())
    return stored


def preview_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per subset after both splits, to check there are enough fraud cases to train on.

    The subsets are 'live' and, within the history, 'train', 'test' and 'unlabelled'. The imbalance
    ratio of 'train' is the positive class weight used in training.
    """
    history = read_table(spark, data_dir, "till_transactions")
    sales = materialize(
        history.select("transaction_id", "txn_ts", "is_fraud").distinct()
    )
    is_live = splits.is_live(sales)
    split = when(splits.is_holdout(sales.filter(~is_live)), "test").otherwise("train")
    subset = when(is_live, "live").when(is_labelled(), split).otherwise("unlabelled")
    return (
        sales.groupBy(subset.alias("part"))
        .agg(
            count("*").alias("transactions"),
            count_if(col("is_fraud") == 1).alias("frauds"),
            count_if(col("is_fraud") == 0).alias("legitimate"),
        )
        .withColumn("imbalance_ratio", try_divide("legitimate", "frauds"))
    )


def disjoint_audit_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Sequence[Fraction] = splits.AUDIT_FRACTIONS,
    seed: int = splits.SEED,
) -> DataFrame:
    """Draw disjoint audit samples, by default 1%, 0.5% and 0.5% of the sales."""
    sales = read_table(spark, data_dir, "till_transactions")
    return (
        sales.withColumn(
            "sample_no", splits.sample_number(sales, shares, seed, repeats=True)
        )
        .filter(col("sample_no").isNotNull())
        .select("transaction_id", "sample_no", "cashier_id", "txn_ts")
        .distinct()
    )


def renumber_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to sales in time order and to cashiers in original ID order."""
    history = read_table(spark, data_dir, "till_transactions")
    sales = history.select(
        "transaction_id", "cashier_id", "txn_ts", splits.time_rank().alias("at")
    )

    def build_cashier_lookup() -> Lookup:
        cashiers = materialize(history.select("cashier_id").dropna().distinct())
        new_id = _format_id(*CASHIER_ID_FORM).alias("new_cashier_id")
        id_mapping = with_row_number(cashiers, ["cashier_id"]).select(
            "cashier_id", new_id
        )
        return Lookup(id_mapping, "cashier_id")

    cashier_lookup, numbered_sales = concurrently(
        spark,
        build_cashier_lookup,
        lambda: with_row_number(sales, ["at", "transaction_id"], repeats=True),
    )
    return cashier_lookup.join(numbered_sales).select(
        "transaction_id",
        "txn_ts",
        _format_id(*TRANSACTION_ID_FORM).alias("new_transaction_id"),
        "new_cashier_id",
    )


def _format_id(prefix: str, min_digits: int) -> Column:
    """Return ``prefix`` plus ``position``, zero-padded to ``min_digits`` and never truncated."""
    number = col("position").cast("string")
    return concat(lit(prefix), repeat(lit("0"), min_digits - length(number)), number)
