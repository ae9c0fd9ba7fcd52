"""Trimming, number parsing and comma-separated list helpers shared by all cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Deliberately stricter than a cast, which would also accept 'NaN', 'inf', '1e3' and '1.5d'.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:[.][0-9]*)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Trimming a custom character set is slow, so skip it when both ends are visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def remove_substring(text: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of the substring."""
    return replace(text, lit(substring))


def number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal number, ignoring surrounding whitespace; null if invalid or out of range."""
    # Fast path: nearly all values can be cast directly, and matching is cheaper than extracting.
    is_castable = as_column(text).rlike(rf"\A{NUMBER_PATTERN} ?\z")
    numeric_text = when(is_castable, as_column(text)).otherwise(
        _extract_group(text, f"({NUMBER_PATTERN})")
    )
    return numeric_text.try_cast(data_type)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, ignoring surrounding whitespace; null if invalid or out of range."""
    return _extract_group(text, f"({INTEGER_PATTERN})").try_cast("int")


def parse_truncated_number(text: ColumnOrName) -> Column:
    """Parse a number and truncate it to a 64-bit integer; null if invalid or out of range."""
    return _extract_group(text, f"({INTEGER_PATTERN})(?:[.][0-9]*)?").try_cast("bigint")


def is_yes(text: ColumnOrName) -> Column:
    """Check for 'yes', ignoring case and surrounding whitespace; false for null."""
    text = as_column(text)
    # Short-circuit the two common values to skip the regex.
    return (
        text.isNotNull()
        & (text != "No")
        & ((text == "Yes") | text.rlike(_padded_pattern("(?i:yes)")))
    )


def entry_count(text: ColumnOrName) -> Column:
    """Count comma-separated entries, including empty ones; null counts as one empty entry."""
    return (
        coalesce(octet_length(text) - octet_length(remove_substring(text, ",")), lit(0))
        + 1
    )


def non_blank_entry_count(text: ColumnOrName) -> Column:
    """Count non-blank comma-separated entries; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^,\p{IsWhite_Space}][^,]*")), lit(0))


def split_entries(text: ColumnOrName, separator: str) -> Column:
    """Split a delimited string into an array of trimmed, non-empty entries."""
    return array_remove(transform(split(text, separator), strip), "")


def first_entry(text: ColumnOrName) -> Column:
    """Return the trimmed text before the first comma."""
    return strip(substring_index(text, ",", 1))


def _padded_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def _extract_group(text: ColumnOrName, pattern: str) -> Column:
    # Return null rather than '' on no match: a failed cast costs an exception per row.
    return nullif(regexp_extract(text, _padded_pattern(pattern), 1), lit(""))
