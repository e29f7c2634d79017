"""Matrix arithmetic on array columns, one slice of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ringfence.functions.matrices import from_matrix, slice_batches, to_matrix


@dataclass(frozen=True)
class MatrixStep:
    """A vectorized transform: ``compute`` maps matrices with one row per record to the columns of ``schema``.

    Each output is a 1-D array, or a 2-D array for an array column.
    """

    compute: Callable[..., Sequence[np.ndarray]]
    schema: str

    def output_schema(self, passthrough_schema: StructType) -> StructType:
        """Return ``passthrough_schema`` with this step's output fields appended."""
        return StructType(
            passthrough_schema.fields + StructType.fromDDL(self.schema).fields
        )

    def columns(self, *matrices: np.ndarray) -> list[pa.Array]:
        """Run the step and return its results as Arrow columns."""
        return [
            from_matrix(result) if result.ndim == 2 else pa.array(result)
            for result in self.compute(*matrices)
        ]


def apply_step(
    df: DataFrame, input_columns: Sequence[str], step: MatrixStep
) -> DataFrame:
    """Replace the array columns ``input_columns`` with the results of ``step``, without a shuffle."""
    output_schema = step.output_schema(df.drop(*input_columns).schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = step.columns(
                *(to_matrix(batch[column]) for column in input_columns)
            )
            yield pa.record_batch(
                batch.drop_columns(input_columns).columns + results, output_schema.names
            )

    return df.mapInArrow(transform_batches, output_schema)
