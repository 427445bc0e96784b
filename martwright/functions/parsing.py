"""Parse timestamps and numbers that feeds deliver as strings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.money import MONEY

# Timestamp formats used by the feeds: four date formats with a time component, then the same four without.
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "dd-MM-yyyy",
)

_FIXED_WIDTH_FORMAT = re.compile(
    r"(?:yyyy|MM|dd|HH|mm|ss)(?:[-/.: ](?:yyyy|MM|dd|HH|mm|ss))+"
)

_MANTISSA_PATTERN = r"(?:\d+(?:[.,]\d*)?|[.,]\d+)"
_NUMBER_PATTERN = rf"^\s*[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\s*\z"
# Numbers that round to zero but whose exponent a cast would reject or spend minutes expanding.
_ZERO_OR_UNDERFLOW_PATTERN = rf"^\s*[+-]?(?:(?:0+(?:[.,]0*)?|[.,]0+)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{4,}})\s*\z"


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Parse a timestamp with a single format, returning null on failure.

    Each failed parse costs a JVM exception, so a fixed-width format is only tried on strings with a matching
    length and first separator. Each row is then parsed once instead of up to eight times.
    """
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    if not _FIXED_WIDTH_FORMAT.fullmatch(fmt):
        return parsed
    separator = re.search(r"\W", fmt)
    is_candidate = (F.octet_length(text) == len(fmt)) & (
        text.substr(separator.end(), 1) == separator[0]
    )
    if "yyyy" in fmt:
        is_candidate &= text.substr(fmt.index("yyyy") + 1, 4) != "0000"
    return F.when(is_candidate, parsed)


def parse_time(text: Column, layouts: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse a timestamp with the first format that matches the whole string, returning null if none does."""
    return F.coalesce(*(_parse_with_format(text, fmt) for fmt in layouts))


def time_layout(text: Column, layouts: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Return the zero-based index of the format `parse_time` would use, or null if none matches."""
    matches = (_parse_with_format(text, fmt).isNotNull() for fmt in layouts)
    return F.coalesce(*(F.when(match, index) for index, match in enumerate(matches)))


def month_digits(text: Column) -> Column:
    """Extract yyyyMM without parsing. The result is undefined for strings that match none of `TIMESTAMP_FORMATS`."""
    year_first = F.concat(text.substr(1, 4), text.substr(6, 2))
    day_first = F.concat(text.substr(7, 4), text.substr(4, 2))
    return F.when(text.substr(5, 1).isin("-", "/"), year_first).otherwise(day_first)


def parse_number(
    text: Column, *, if_null: int | None = None, strict: bool = False
) -> Column:
    """Parse a number with a decimal point or comma as decimal(18,2), rounding half away from zero.

    Null input returns `if_null`. Malformed or out-of-range input returns null, or fails the
    job if `strict` is set.
    """
    parsed = F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY)
    cases = [
        F.when(text.rlike(_NUMBER_PATTERN), parsed),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(MONEY)),
    ]
    if if_null is not None:
        cases.append(F.when(text.isNull(), F.lit(if_null).cast(MONEY)))
    if strict:
        cases.append(
            F.when(
                text.isNotNull(),
                F.raise_error(F.concat(F.lit("Malformed number: "), text)),
            )
        )
    return F.coalesce(*cases)
