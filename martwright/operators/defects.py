"""Inject realistic data quality defects into clean rows.

Rows are selected by modular arithmetic on a key, never at random, so the result is deterministic across
partitionings and retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import to_money
from martwright.functions.parsing import TIMESTAMP_FORMATS
from martwright.functions.text import label_at

REVISION = "revision"


@dataclass(frozen=True, eq=False)
class RowSelector:
    """Selects rows and variants by the non-negative remainder (`pmod`) of an integer key."""

    key: Column

    def every(self, modulus: int, *remainders: int) -> Column:
        """Return a condition that is true where the key modulo `modulus` is one of `remainders`."""
        return F.pmod(self.key, F.lit(modulus)).isin(*remainders)

    def one_of(self, variants: Sequence[str]) -> Column:
        """Select a variant, round-robin by key."""
        return label_at(F.pmod(self.key, F.lit(len(variants))), variants)

    def time_text(
        self, timestamp: Column, formats: Sequence[str] = TIMESTAMP_FORMATS
    ) -> Column:
        """Format a timestamp as a string, choosing the format round-robin by key."""
        formatted = [F.date_format(timestamp, fmt) for fmt in formats]
        return F.elt(F.pmod(self.key, F.lit(len(formats))).cast("int") + 1, *formatted)


def inject_defect(
    value: Column, condition: Column, replacement: Column | str | None = None
) -> Column:
    """Replace `value` with `replacement` (null by default) where `condition` is true."""
    return F.when(condition, replacement).otherwise(value)


def format_amount(amount: Column, use_comma: Column | None = None) -> Column:
    """Format an amount with two decimal places, using a decimal comma where `use_comma` is true."""
    text = to_money(amount).cast("string")
    return (
        text
        if use_comma is None
        else inject_defect(text, use_comma, F.replace(text, F.lit("."), F.lit(",")))
    )


def with_revisions(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Emit every row as revision 0, plus a revision 1 with `updates` applied for rows matching `condition`."""
    exploded = df.withColumn(
        REVISION, F.explode(F.when(condition, F.lit([0, 1])).otherwise(F.lit([0])))
    )
    return exploded.withColumns(
        {
            name: inject_defect(F.col(name), F.col(REVISION) == 1, value)
            for name, value in updates.items()
        }
    )
