"""DataFrame helpers for processing Arrow batches in Python and joining the results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringfence.llm.arrays import batch_segments, run_offsets
from ringfence.llm.texts import BLOCK_BYTES, iter_text_blocks
from ringfence.operators.skew import (
    MAX_BROADCAST_ROWS,
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    find_hot_keys_in_sample,
    probe,
)

Columns = Sequence[np.ndarray | pa.Array | list]
ROW_KEY = ("doc", "version")
OUTPUT_BATCH_BYTES = 1 << 20
OUTPUT_BATCH_PARTS = 1000


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    source: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to blocks of ``source``, the only column sent to Python."""
    fields = _ddl_to_arrow_schema(schema)

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block in iter_text_blocks(values, block_bytes):
                yield _record_batch(func(values[block]), fields).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    annotate_udf = arrow_udf(process_blocks, schema).asNondeterministic()
    return with_struct_fields(docs, annotate_udf(source))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column with that name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: struct_df[temp_col][name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify a document's text even when ids are null or duplicated."""
    doc, version = ROW_KEY
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias(doc),
        xxhash64("doc_id", "text").alias(version),
    ]


def find_floods(docs: DataFrame) -> HotKeys:
    """Find the hot ``version`` keys of heavily duplicated (id, text) pairs. Text is only read if an id is hot."""
    hot_ids = find_hot_keys(docs, "doc_id")
    if not hot_ids.pieces:
        return NO_HOT_KEYS
    return find_hot_keys_in_sample(
        probe(docs.where(hot_ids.contains("doc_id"))).select(*row_key_columns()),
        "version",
    )


def collapse_hot_keys(keyed_df: DataFrame, floods: HotKeys) -> DataFrame:
    """Deduplicate each hot key in ``floods`` to one row, with its row count in ``copies``.

    All other rows get ``copies`` = 1 and are not shuffled.
    """
    if not floods.pieces:
        return keyed_df.withColumn("copies", lit(1))
    is_hot = floods.contains("version")
    first_row = first(F.struct("*")).alias("example")
    deduplicated_df = (
        keyed_df.where(is_hot)
        .groupBy(*ROW_KEY)
        .agg(first_row, count("*").alias("copies"))
    )
    return (
        keyed_df.where(~is_hot)
        .withColumn("copies", lit(1))
        .union(deduplicated_df.select("example.*", "copies"))
    )


def join_on_row_key(
    docs: DataFrame,
    results: DataFrame,
    usually_few: bool = False,
    floods: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``ROW_KEY``, to ``docs``.

    With ``usually_few``, ``results`` should be materialized: it is counted and, if small, broadcast to avoid shuffling
    the text. If it is not broadcast, the hot keys in ``floods`` (detected unless provided) are salted across tasks.
    """
    *join_keys, struct_col, salt_col = (
        unique_column_name(docs, name) for name in (*ROW_KEY, "finding", "salt")
    )
    keyed_df = docs.withColumns(dict(zip(join_keys, row_key_columns())))
    lookup_df = results.select(
        *ROW_KEY, F.struct(*results.drop(*ROW_KEY).columns)
    ).toDF(*join_keys, struct_col)
    # A hash join avoids sorting the text. Only the results are held in memory, and their keys are distinct.
    strategy = (
        "broadcast"
        if usually_few and _count_rows_and_elements(results) <= MAX_BROADCAST_ROWS
        else "shuffle_hash"
    )
    if strategy != "broadcast" and (floods := floods or find_floods(docs)).pieces:
        # Salt by partition id: nothing else distinguishes a hot key's rows, and it is stable across task retries.
        num_salts = floods.pieces_of(join_keys[-1])
        join_keys = [*join_keys, salt_col]
        keyed_df = keyed_df.withColumn(salt_col, pmod(spark_partition_id(), num_salts))
        lookup_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
    joined_df = keyed_df.join(lookup_df.hint(strategy), join_keys, "left").drop(
        *join_keys
    )
    return with_struct_fields(joined_df, col(struct_col)).drop(struct_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced, even inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the columns it yields as a DataFrame."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    rows: int = 1,
) -> DataFrame:
    """Group ``df`` by integer ``keys`` and apply ``func`` to the groups, which must be of bounded size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. Each call to ``func`` receives as many
    complete groups as fit in ``rows`` rows, and at least one.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for groups in _rebatch_by_group(batches, keys, rows):
            yield from func(groups)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches and return the columns it yields as a DataFrame."""
    fields = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in func(batches):
            buffer.append(_record_batch(columns, fields))
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if (
                buffered_bytes >= OUTPUT_BATCH_BYTES
                or len(buffer) >= OUTPUT_BATCH_PARTS
            ):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, schema)


def _count_rows_and_elements(df: DataFrame) -> int:
    array_sizes = (
        zeroifnull(array_size(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    return df.agg(zeroifnull(F.sum(sum(array_sizes, lit(1))))).first()[0]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that each batch holds as many complete groups as fit in ``rows`` rows."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = np.unique(
            np.concatenate([run_offsets(batch[key].to_numpy()) for key in keys])
        )
        *complete, last = (
            batch[offsets[run.start] : offsets[run.stop]]
            for run in batch_segments(offsets, rows)
        )
        yield from complete
        pending = [last]
    yield from pending


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
