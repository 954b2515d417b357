"""Jobs that apply rule-based fraud detection to the transaction history."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from tillwatch.functions.rules import FraudRules
from tillwatch.sources.catalog import read_table

__all__ = ["flag_fraud_patterns", "rules_against_labels"]


def flag_fraud_patterns(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Return transactions that match the sweethearting, cash skimming or extreme outlier rule."""
    flags = rules.flags()
    return (
        read_table(spark, data_dir, "till_transactions")
        .withColumns(flags)
        .filter(reduce(or_, map(col, flags)))
        .select("transaction_id", "cashier_id", "txn_ts", *flags)
        .distinct()
    )


def rules_against_labels(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Evaluate each rule against the audit labels; ``no_rule`` covers unflagged transactions."""
    flags = rules.flags()
    flags["no_rule"] = ~reduce(or_, flags.values())
    is_fraud = col("is_fraud") == 1
    is_legitimate = col("is_fraud") == 0
    rule_counts = [
        struct(
            lit(rule_name).alias("rule_name"),
            count_if(rule_name).alias("transactions"),
            count_if(col(rule_name) & is_fraud).alias("frauds"),
            count_if(col(rule_name) & is_legitimate).alias("legitimate"),
        )
        for rule_name in flags
    ]
    labelled_count = col("frauds") + col("legitimate")
    return (
        read_table(spark, data_dir, "till_transactions")
        .withColumns(flags)
        .select("transaction_id", "is_fraud", *flags)
        .distinct()
        .agg(array(*rule_counts).alias("rules"), count_if(is_fraud).alias("all_frauds"))
        .select(inline("rules"), "all_frauds")
        .withColumns(
            {
                "unlabelled": col("transactions") - labelled_count,
                "fraud_share": try_divide("frauds", labelled_count),
                "share_of_all_frauds": try_divide("frauds", "all_frauds"),
            }
        )
        .drop("all_frauds")
    )
