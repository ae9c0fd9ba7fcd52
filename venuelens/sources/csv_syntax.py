"""Column expressions for CSV parsing, shared by all export readers.

A quote opens a quoted field only at the start of a field. Inside it, quotes are escaped by doubling
and the first unescaped quote closes it. Any other quote, as in `12" Pizza`, is literal text. An
unclosed quoted field would consume the rest of the file, so the job fails with the file name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    when,
    zip_with,
)

from venuelens.functions.text import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack growth, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]+|\r(?!\n))*+'

# Matches a full record, or the opening quote of an unclosed field.
RECORD_PATTERN = rf'(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+|"'
UNCLOSED_QUOTE = '"'

_FIELD_PARTS = rf'(?:"({_QUOTED_CONTENT})")?+([^,]*+),'
_UNCLOSED_QUOTE_LINE = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def fields(record: Column) -> Column:
    """Parse a CSV record into an array of unescaped field values."""
    terminated = concat(record, lit(","))
    pattern = lit(_FIELD_PARTS)
    return zip_with(
        regexp_extract_all(terminated, pattern, 1),
        regexp_extract_all(terminated, pattern, 2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )


def ends_in_quotes(line: ColumnOrName, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field."""
    line = as_column(line)
    normalized = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), normalized.rlike(_UNCLOSED_QUOTE_LINE)).otherwise(
        starts_in_quotes
    )


def fail_if(condition: Column, file_col: str, reason: str) -> Column:
    """Build a predicate that raises with the file name if `condition` holds, and is otherwise true."""
    error = raise_error(format_string(f"The export %s {reason}.", file_col))
    return when(condition, error.cast("boolean")).otherwise(True)


def fail_if_unclosed_quote(condition: Column, file_col: str) -> Column:
    """Build a `fail_if` predicate that reports an unclosed quoted field."""
    return fail_if(condition, file_col, "has a quoted field that is never closed")
