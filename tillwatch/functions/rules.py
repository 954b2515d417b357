"""Rule-based detection of known fraud patterns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.functions.numbers import finite_or_null


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the three detection rules.

    *Sweethearting*: the measured weight far exceeds that of the scanned items and the total is low.
    *Cash skimming*: the drawer opens without a sale while nearly every item is voided.
    *Extreme outlier*: a very large purchase, usually legitimate.
    """

    min_excess_grams: float = 500
    max_sweetheart_amount: float = 20
    min_no_sales: int = 1
    min_voids: int = 3
    max_items_kept: int = 2
    min_extreme_items: int = 300
    min_extreme_amount: float = 5000

    def flags(self) -> dict[str, Column]:
        """Return a non-null flag per rule; comparisons with missing values evaluate to false."""
        amount = finite_or_null("total_amount")
        excess_grams = finite_or_null("weight_variance")
        item_count = col("item_count").cast("long")
        void_count = col("void_count")
        conditions = {
            "sweethearting": (excess_grams >= self.min_excess_grams)
            & (amount <= self.max_sweetheart_amount),
            "cash_skimming": (col("no_sale_count") >= self.min_no_sales)
            & (void_count >= self.min_voids)
            & (void_count >= item_count - self.max_items_kept),
            "extreme_outlier": (item_count >= self.min_extreme_items)
            | (amount >= self.min_extreme_amount),
        }
        return {
            name: coalesce(condition, lit(False))
            for name, condition in conditions.items()
        }
