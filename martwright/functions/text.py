"""Normalise codes, email addresses and flags."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# String representations of true and false used by the feeds.
TRUE_STRINGS = ("true", "1", "yes")
FALSE_STRINGS = ("false", "0", "no")


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a status or state code."""
    return F.upper(F.trim(text))


def normalize_email(text: Column | str) -> Column:
    """Lowercase an email address. Spaces are preserved because stored hashes include them."""
    return F.lower(text)


def normalize_flag(text: Column | str) -> Column:
    """Uppercase a flag. The result is still a string, so `TRUE`, `1` and `YES` remain distinct."""
    return F.upper(text)


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase a string for comparison."""
    return F.lower(F.trim(text))


def read_flag(text: Column | str) -> Column:
    """Parse a flag as a boolean, returning null for unrecognised values."""
    normalized = trim_and_lower(text)
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def label_at(index: Column, labels: Sequence[str], first: int = 0) -> Column:
    """Return the label at `index`, counting from `first`, or null if the index is out of range."""
    return F.get(F.lit(list(labels)), (index - first).cast("int"))


def fold_accents(text: Column | str) -> Column:
    """Remove accents, trim spaces and tabs, and lowercase a string.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply to distinct values to limit the cost.
    """

    @F.pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    return F.lower(
        F.btrim(F.regexp_replace(decompose(text), r"\p{M}", ""), F.lit(" \t"))
    )
