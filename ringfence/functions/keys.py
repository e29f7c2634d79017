"""Column expressions for date parsing, session keys and hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    isnull,
    left,
    length,
    lit,
    struct,
    try_to_timestamp,
    when,
    xxhash64,
)

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_LENGTH = 10


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date in ``text``, returning null if it is missing or invalid.

    For other formats, pass a Spark datetime ``pattern`` that matches the entire string.
    """
    if pattern is not None:
        return try_to_timestamp(text, lit(pattern)).cast("date")
    return when(
        text.rlike(f"^{ISO_DATE_PATTERN}"),
        text.substr(1, ISO_DATE_LENGTH).try_cast("date"),
    )


def session_key(session_id: Column, day: Column) -> Column:
    """Build the session-day key ``<session_id>-<yyyy-MM-dd>``, or null if either part is null."""
    return concat(session_id, lit("-"), day.cast("string"))


def extract_session_id(key: Column) -> Column:
    """Extract the session ID from a session key."""
    return left(key, length(key) - (ISO_DATE_LENGTH + 1))


def extract_session_date(key: Column) -> Column:
    """Extract the date from a session key."""
    return key.substr(-ISO_DATE_LENGTH, ISO_DATE_LENGTH).cast("date")


def digest_to_fraction(hex_digest: Column) -> Column:
    """Map a hex digest to a uniformly distributed value in [0, 1), preserving sort order."""
    return conv(hex_digest.substr(1, 8), 16, 10).cast("double") / 2.0**32


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of ``columns`` for comparing wide rows for equality."""
    # Spark's hashes skip nulls, so hash the null mask too: (null, 'a') must differ from ('a', null).
    hash_inputs = [struct(*columns), array(*(isnull(name) for name in columns))]
    return struct(
        xxhash64(lit(1), *hash_inputs).alias("high"),
        xxhash64(lit(2), *hash_inputs).alias("low"),
    )
