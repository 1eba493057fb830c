"""Applies vectorised functions to a DataFrame in Arrow slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardmood.llm.arrays import run_start_mask

SLICE_BYTES = 2 << 20

Columns = dict[str, np.ndarray | pa.Array | list]


def whole_text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return "_" + uuid4().hex.translate(str.maketrans("abcdef", "012345"))


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(column), np.int64)


def slices(rows: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield consecutive, non-empty slices of similar size, each about ``SLICE_BYTES`` excluding its first row."""
    columns = rows.columns if isinstance(rows, pa.RecordBatch) else [rows]
    cumulative_bytes = np.cumsum(
        sum(_estimate_row_bytes(column) + 8 for column in columns)
    )
    total_bytes = int(cumulative_bytes.max(initial=1))
    slice_ids = (
        (cumulative_bytes - 1) * max(round(total_bytes / SLICE_BYTES), 1) // total_bytes
    )
    for start, end in pairwise([*np.flatnonzero(run_start_mask(slice_ids)), len(rows)]):
        yield rows.slice(start, end - start)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, converted to its types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of the DataFrame. It may return any number of rows per slice."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield to_record_batch(func(batch_slice), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def with_computed_columns(
    rows: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``input_col``. Only that column is sent to Python."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield to_record_batch(func(batch_slice), arrow_schema).to_struct_array()

    # Mark the UDF as nondeterministic so that a downstream filter on its output does not make Spark evaluate it twice.
    result_struct = arrow_udf(process_batches, result_type).asNondeterministic()(
        input_col
    )
    temp_name = temp_column_name()
    output_cols = {field: col(temp_name)[field] for field in result_type.names}
    return (
        rows.withColumn(temp_name, result_struct)
        .withColumns(output_cols)
        .drop(temp_name)
    )
