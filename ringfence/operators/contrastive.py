"""Per-batch metrics for how well embeddings separate their tags.

Pairs are computed only within one batch's similarity matrix, which is bounded by the batch size; they are
never materialized as rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    md5,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ringfence.functions.keys import digest_to_fraction
from ringfence.functions.matrices import to_matrix
from ringfence.functions.network import l2_normalize, npairs_loss
from ringfence.operators.ranking import running_total, uniform_sort_range
from ringfence.scratch import materialize
from ringfence.settings import EncoderSettings

_LOSS_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "n_rows": pa.int64(),
        "positives": pa.int64(),
        "loss": pa.float64(),
    }
)
_SIMILARITY_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "tag_low": pa.int32(),
        "tag_high": pa.int32(),
        "n_pairs": pa.int64(),
        "mean_similarity": pa.float64(),
        "min_similarity": pa.float64(),
        "max_similarity": pa.float64(),
    }
)


def assign_batches(embeddings: DataFrame, batch_size: int) -> DataFrame:
    """Split the rows into consecutive batches, ordered by the MD5 digest of their key and then by tag.

    Duplicates of a ``session_key`` and ``tag`` are collapsed to one row per ``batch_id``, counted in ``copies``.
    """
    counts = embeddings.groupBy("session_key", "tag").agg(
        count("*").alias("copies"), any_value("embedding").alias("embedding")
    )
    digest = md5("session_key")
    ranges = materialize(uniform_sort_range(counts, digest_to_fraction(digest)))
    with_offsets = running_total(
        ranges, [], [digest, "tag", "session_key"], col("copies"), "end"
    )

    batch_ids = expr(
        f"sequence((end - copies) div {batch_size}, (end - 1) div {batch_size})"
    )
    group_start = col("end") - col("copies")
    batch_start = col("batch_id") * batch_size
    overlap = least("end", batch_start + batch_size) - greatest(
        group_start, batch_start
    )
    return (
        with_offsets.withColumn("batch_id", explode(batch_ids))
        .withColumn("copies", overlap)
        .drop("end")
    )


def batch_losses(
    embeddings: DataFrame, settings: EncoderSettings = EncoderSettings()
) -> DataFrame:
    """Compute the row count, risky row count and supervised contrastive loss of each batch."""

    def compute_loss(key: tuple[pa.Scalar], batch: pa.Table) -> pa.Table:
        rows = _expand_copies(batch)
        tags = rows["tag"].to_numpy()
        loss, _ = npairs_loss(to_matrix(rows["embedding"]), tags, settings.temperature)
        return _as_table(
            [(key[0].as_py(), len(rows), int((tags == 1).sum()), loss)], _LOSS_SCHEMA
        )

    batches = assign_batches(embeddings, settings.batch_size).groupBy("batch_id")
    return batches.applyInArrow(compute_loss, from_arrow_schema(_LOSS_SCHEMA))


def batch_similarities(
    embeddings: DataFrame, settings: EncoderSettings = EncoderSettings()
) -> DataFrame:
    """Summarise the temperature-scaled cosine similarity between different session-days, per batch and tag pair."""

    def summarise_batch(key: tuple[pa.Scalar], batch: pa.Table) -> pa.Table:
        rows = _expand_copies(batch.sort_by("tag"))
        tags = rows["tag"].to_numpy()
        session_indices = (
            rows["session_key"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        unit_vectors, _ = l2_normalize(to_matrix(rows["embedding"]))
        similarity = (
            np.clip(unit_vectors @ unit_vectors.T, -1.0, 1.0) / settings.temperature
        )
        pair_mask = np.triu(session_indices[:, None] != session_indices)
        summaries = []
        for low, high in combinations_with_replacement(np.unique(tags).tolist(), 2):
            values = similarity[pair_mask & np.outer(tags == low, tags == high)]
            if len(values):
                mean = np.clip(values.mean(), values.min(), values.max())
                summaries.append(
                    (
                        key[0].as_py(),
                        low,
                        high,
                        len(values),
                        mean,
                        values.min(),
                        values.max(),
                    )
                )
        return _as_table(summaries, _SIMILARITY_SCHEMA)

    batches = assign_batches(embeddings, settings.batch_size).groupBy("batch_id")
    return batches.applyInArrow(summarise_batch, from_arrow_schema(_SIMILARITY_SCHEMA))


def _expand_copies(batch: pa.Table) -> pa.Table:
    return batch.take(np.repeat(np.arange(len(batch)), batch["copies"].to_numpy()))


def _as_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
