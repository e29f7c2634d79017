"""Delivered CSV files: one directory ``<prefix><day>.csv/`` per feed and day, each file with its own header.

Files are read as text lines, so large files are split across tasks. The same parser handles files in
storage and the archive table ``feed_lines``, which stores late deliveries line by line.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    right,
    signum,
    size,
    substr,
    substring_index,
    transform,
    url_encode,
    when,
)

from ringfence.functions.constants import nested_literal
from ringfence.functions.csv_text import split_fields, unquote
from ringfence.functions.keys import ISO_DATE_PATTERN, ISO_DATE_LENGTH, parse_date
from ringfence.functions.numbers import to_number
from ringfence.model import Manifest
from ringfence.operators.columns import expand_array, quoted
from ringfence.operators.filters import add_session_key
from ringfence.operators.skew import broadcast_or_salted_join, salt_bucket_count
from ringfence.session import map_concurrently
from ringfence.settings import DateRange
from ringfence.sources.csv_records import assemble_records
from ringfence.sources.files import list_child_names
from ringfence.sources.schemas import FEED_KEYS, SCHEMAS

log = logging.getLogger(__name__)

MIN_RESTORED_LINES = 2_000
MAX_RESTORED_LINES = 200_000
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Feed:
    """A daily feed definition: its directory prefix, the table that defines its schema, and any ``added`` columns.

    Each record is one line unless the feed is ``multiline``, in which case quoted values may contain line breaks.
    """

    prefix: str
    table: str
    added: tuple[tuple[str, str], ...] = ()
    multiline: bool = False

    @property
    def schema(self) -> dict[str, str]:
        """The names and types of the columns read from the files."""
        return SCHEMAS[self.table] | dict(self.added)

    def for_model(self, manifest: Manifest) -> Feed:
        """Return a copy of this feed extended with the model's input columns."""
        inputs_by_table = {
            "numeric_feed": dict.fromkeys(manifest.numeric_layout.scalars, "double"),
            "category_feed": dict.fromkeys(manifest.categories, "string"),
        }
        return replace(self, added=tuple(inputs_by_table.get(self.table, {}).items()))

    def folder_name(self, day: date) -> str:
        """Return the name of the directory that holds the files for ``day``."""
        return f"{self.prefix}{day}.csv"


# The directory prefixes under which the feeds are delivered.
NUMERIC_FEED = Feed("num_feat_daily_", "numeric_feed")
CATEGORY_FEED = Feed("cat_feat_daily_", "category_feed")
NUMERIC_TRAINING_FEED = Feed("num_feat_training_", "numeric_feed")
CATEGORY_TRAINING_FEED = Feed("cat_feat_training_", "category_feed")
TAG_FEED = Feed("training_tags_", "training_tags")

SCORING_FEEDS = (NUMERIC_FEED, CATEGORY_FEED)
TRAINING_FEEDS = (NUMERIC_TRAINING_FEED, CATEGORY_TRAINING_FEED, TAG_FEED)


@dataclass(frozen=True)
class Delivery:
    """The headers and data records of delivered files, each with ``file_path`` and ``line_text``.

    Paths are relative and start with the day's directory.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def from_archive(
        cls, archive_df: DataFrame, feed: Feed, day: date | None = None
    ) -> Delivery:
        """Load the archived files of ``feed`` for ``day``, or for all days."""
        path = col("file_path")
        if day is None:
            predicate = path.startswith(feed.prefix) & path.rlike(
                rf"^{re.escape(feed.prefix)}{ISO_DATE_PATTERN}\.csv/"
            )
        else:
            predicate = path.startswith(f"{feed.folder_name(day)}/")
        lines_df = archive_df.filter(predicate)
        return cls(
            lines_df.filter(col("line_no") == 1), lines_df.filter(col("line_no") != 1)
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, root: str, feed: Feed, days: DateRange
    ) -> Delivery:
        """Load the files of ``feed`` for ``days`` under ``root``. At least one of those days must have a directory."""
        expected_paths = [f"{root}/{feed.folder_name(day)}" for day in days.days()]
        paths = sorted(
            {f"{root}/{name}" for name in list_child_names(spark, root)}.intersection(
                expected_paths
            )
        )
        if not paths:
            raise FileNotFoundError(
                f"nothing was delivered to {', '.join(expected_paths)}"
            )
        if missing_paths := sorted(set(expected_paths) - set(paths)):
            log.warning("nothing was delivered to %s", ", ".join(missing_paths))
        relative_path = regexp_extract(
            "_metadata.file_path",
            rf"^.*/({re.escape(feed.prefix)}{ISO_DATE_PATTERN}\.csv/.*)",
            1,
        )
        lines_df = spark.read.text(
            paths, lineSep="\n" if feed.multiline else None, recursiveFileLookup=True
        ).select(
            relative_path.alias("file_path"),
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("block_start"),
        )
        if feed.multiline:
            records_df = assemble_records(lines_df)
            return cls(
                records_df.filter(col("place") == 0),
                records_df.filter(col("place") != 0),
            )
        # The id increases in read order, so the header has the lowest id in a file's first block.
        first_blocks_df = lines_df.filter(col("block_start") == 0).withColumn(
            "order", monotonically_increasing_id()
        )
        headers_df = first_blocks_df.groupBy("file_path").agg(
            min_by("line_text", "order").alias("line_text")
        )
        # Headers can stay in the records: parsed as data they have no valid date, so they are filtered out.
        return cls(headers_df, lines_df)

    def usable_headers(self) -> DataFrame:
        """Return the ``file_path`` and column ``names`` of each file with a valid header."""
        return self.headers.select(
            "file_path", parse_header(col("line_text")).alias("names")
        ).dropna()


def parse_header(line: Column) -> Column:
    """Parse a header into lowercase column names, or null if it is malformed, lacks a key or has duplicate names."""
    names = transform(split_fields(lower(line)), unquote)
    has_keys = size(array_except(lit(list(FEED_KEYS)), names)) == 0
    return when(has_keys & (size(array_distinct(names)) == size(names)), names)


def parse_delivery(delivery: Delivery, feed: Feed) -> DataFrame:
    """Parse a delivery into the feed's declared schema, plus ``file_path`` and ``session_key``.

    Columns are matched by header name, ignoring case and order; missing columns are null and unknown ones are
    ignored. Short lines are padded, and empty fields are null. Skips files without a valid header, malformed lines,
    lines with too many fields, and rows with no session id or a date that differs from their directory's.
    """
    columns = [name for name in feed.schema if name not in FEED_KEYS]
    parsed_df = cast_features(
        expand_array(parse_valid_lines(delivery, feed, columns), "_values", columns),
        feed.schema,
    )
    return parsed_df.select("file_path", *map(quoted, feed.schema), "session_key")


def parse_valid_lines(
    delivery: Delivery, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`parse_delivery` with file path, keys, and ``columns`` as strings in ``_values``."""
    names = col("names")
    target_columns = nested_literal([*columns, *FEED_KEYS], "array<string>")
    positions = transform(
        target_columns, lambda name: array_position(names, name) - 1
    ).cast("array<int>")
    layouts_df = delivery.usable_headers().select(
        "file_path", size(names).alias("width"), positions.alias("positions")
    )
    lines_df = broadcast_or_salted_join(
        delivery.records, layouts_df, "file_path", "inner", delivery.records.columns
    )

    def extract_values(fields: Column) -> Column:
        ordered_fields = transform("positions", lambda position: get(fields, position))
        return transform(
            ordered_fields, lambda field: when(~field.isin("", '""'), unquote(field))
        )

    # explode() emits no row for a rejected line and prevents downstream filters from splitting the line again.
    candidates = array(split_fields(col("line_text")))
    accepted = F.filter(candidates, lambda fields: array_size(fields) <= col("width"))
    values_df = lines_df.select(
        "file_path", explode(transform(accepted, extract_values)).alias("_values")
    )
    folder_day = col("file_path").substr(len(feed.prefix) + 1, ISO_DATE_LENGTH)
    key_columns = {
        name: get("_values", index)
        for index, name in enumerate(FEED_KEYS, len(columns))
    }
    return add_session_key(
        values_df.withColumns(key_columns).filter(
            col("event_time").startswith(folder_day)
        )
    )


def read_dated_feed(
    spark: SparkSession, root: str, feed: Feed, days: DateRange
) -> DataFrame:
    """Read and parse the files delivered under ``root`` for ``days``; see :func:`parse_delivery`."""
    return parse_delivery(Delivery.from_files(spark, root, feed, days), feed)


def cast_features(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Cast string columns to their declared types. Values that are not valid numbers of that type become null."""

    def cast_column(name: str) -> Column:
        number = to_number(col(quoted(name)))
        return (
            number
            if schema[name] == "double"
            else when(number % 1 == 0, number.try_cast(schema[name]))
        )

    return df.withColumns(
        {name: cast_column(name) for name in schema if schema[name] != "string"}
    )


def restore_files(archive_df: DataFrame, feed: Feed, day: date, root: str) -> None:
    """Write the archived files of one feed and day back to their directory under ``root``.

    Large files are split into chunks, each starting with the header, so that they are written in parallel.
    """
    delivery = Delivery.from_archive(archive_df, feed, day)
    lines_per_bucket = delivery.records.count() // salt_bucket_count(
        archive_df.sparkSession
    )
    chunk_size = min(max(lines_per_bucket, MIN_RESTORED_LINES), MAX_RESTORED_LINES)
    records_df = delivery.records.withColumn(
        "piece", floor(col("line_no") / chunk_size)
    )
    # Readers strip one leading byte order mark, so double any that was archived as text to preserve it.
    header = regexp_replace(
        coalesce("line_text", lit("")), f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK
    )
    headers_df = (
        records_df.select("file_path", "piece")
        .union(delivery.headers.select("file_path", lit(0)))
        .distinct()
        .join(delivery.headers.drop("line_no"), "file_path", "left")
        .withColumn("line_text", header)
    )
    folder = feed.folder_name(day)
    chunk_name = concat_ws(
        ".", url_encode(substr("file_path", lit(len(folder) + 2))), "piece"
    )
    (
        records_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumn("file", chunk_name)
        .repartition("file")
        .sortWithinPartitions("file", asc_nulls_first("line_no"))
        .select("file", "line_text")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .partitionBy("file")
        .text(f"{root}/{folder}")
    )


def restore_archive(
    archive_df: DataFrame, feeds: Iterable[Feed], root: str
) -> dict[Feed, DateRange]:
    """Run :func:`restore_files` for every archived day of ``feeds`` and return each restored feed's date range."""
    folders_df = archive_df.select(
        substring_index("file_path", "/", 1).alias("name")
    ).filter(col("file_path").contains("/"))
    day = parse_date(right("name", lit(ISO_DATE_LENGTH + len(".csv"))))
    dated_folders = (
        folders_df.distinct().select("name", day.alias("day")).dropna().collect()
    )
    days_by_feed = {
        feed: [
            row.day for row in dated_folders if row.name == feed.folder_name(row.day)
        ]
        for feed in feeds
    }
    feed_days = [(feed, day) for feed, days in days_by_feed.items() for day in days]
    map_concurrently(
        archive_df.sparkSession,
        lambda feed_day: restore_files(archive_df, *feed_day, root),
        feed_days,
    )
    return {
        feed: DateRange(min(days), max(days))
        for feed, days in days_by_feed.items()
        if days
    }


def get_original_file_path(path: Column) -> Column:
    """Map all chunks that :func:`restore_files` wrote for one file to the same path. Other paths are unchanged."""
    return regexp_replace(path, r"(/file=[^/]*)\.-?[0-9]+/part-[^/]*$", "$1")


def classify_lines(archive_df: DataFrame) -> DataFrame:
    """Add each archived line's ``kind``, and ``header_ok`` to indicate whether its file has a valid header.

    ``kind`` is 'header', 'empty', 'broken', 'long', 'short' or 'complete', or null if the file has no valid header.
    """
    line = col("line_text")
    headers_df = archive_df.filter(col("line_no") == 1)
    widths_df = headers_df.select(
        "file_path", array_size(parse_header(line)).alias("width")
    )
    lines_df = broadcast_or_salted_join(
        archive_df, widths_df, "file_path", "left", ["line_no"]
    )
    # Index by the sign instead of comparing three times, so that each line is split only once.
    diff_sign = signum(array_size(split_fields(line)) - col("width")).cast("int")
    kind_by_width = coalesce(
        get(lit(["short", "complete", "long"]), diff_sign + 1), lit("broken")
    )
    kind = (
        when(col("line_no") == 1, "header")
        .when(line == "", "empty")
        .otherwise(kind_by_width)
    )
    header_ok = isnotnull("width")
    return lines_df.withColumns(
        {"header_ok": header_ok, "kind": when(header_ok, kind)}
    ).drop("width")
