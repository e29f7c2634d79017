"""Column expressions for strict parsing of individual CSV lines.

A valid field either contains no commas or double quotes, or is fully quoted with inner quotes escaped by doubling.
Spark's CSV reader silently repairs malformed quoting and cannot detect an extra empty field, so these
expressions are needed to identify the lines to reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE_PATTERN = rf"^(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split ``line`` into raw fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes in a field from :func:`split_fields`."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
