"""Finds duplicate fingerprints in skewed data, where most keys are unique and a few are very frequent.

Fingerprints are small fixed-size records that far outnumber documents. They are packed into binary blobs for a single
shuffle, and only colliding records are expanded into rows. A task sends only its first record for each key to that
key's group. The rest are known duplicates and are salted with ``doc_id``, so a hot key cannot overload any group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from boardmood.llm.arrays import (
    from_binary_array,
    mix64,
    run_start_mask,
    to_binary_array,
)
from boardmood.llm.batches import Columns, slices

RECORDS_PER_GROUP = 50_000
MAX_BUFFERED_RECORDS = 500_000
MIN_GROUPS = 256
ALONE, LEADS, FOLLOWS = range(3)


def _assign_leaders(records: np.ndarray, fields: list[str]) -> None:
    """Mark the smallest record of each duplicate key as ``LEADS`` and the rest as ``FOLLOWS``, in place.

    Records already marked ``FOLLOWS`` are ignored.
    """
    candidates = np.flatnonzero(records["role"] != FOLLOWS)
    candidates = candidates[np.argsort(records["key"][candidates])]
    is_repeat = ~run_start_mask(records["key"][candidates])
    duplicates = candidates[is_repeat | np.roll(is_repeat, -1)]
    duplicates = duplicates[
        np.lexsort([records[field][duplicates] for field in reversed(fields)])
    ]
    records["role"][duplicates] = np.where(
        run_start_mask(records["key"][duplicates]), LEADS, FOLLOWS
    )


def find_key_collisions(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Columns],
    estimated_records: int,
    **extra_fields: str,
) -> DataFrame:
    """Return all records with a duplicate ``key``, with ``leads`` set to true for the smallest record of each key.

    ``fingerprint_fn`` maps a slice of rows to records with a 64-bit ``key``, a ``doc_id`` and the ``extra_fields``,
    which are given as names and NumPy dtypes. Records are compared by those fields in that order.
    ``estimated_records`` only determines the number of shuffle groups.
    """
    dtypes = {"key": "i8", "doc_id": "i8"} | extra_fields
    fields = list(dtypes)
    record_dtype = np.dtype([*dtypes.items(), ("role", "i1")])
    n_groups = max(MIN_GROUPS, estimated_records // RECORDS_PER_GROUP)
    schema = pa.schema(
        [
            *((name, pa.from_numpy_dtype(dtype)) for name, dtype in dtypes.items()),
            ("leads", pa.bool_()),
        ]
    )

    def pack_records(records: np.ndarray) -> pa.RecordBatch:
        _assign_leaders(records, fields)
        group_ids = (
            mix64(records["key"] + records["doc_id"] * (records["role"] == FOLLOWS))
            % n_groups
        ).view(np.int64)
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(n_groups)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(group_ids[order]))
        blobs = to_binary_array(records.take(order), np.append(starts, len(order)))
        return pa.record_batch({"group": group_ids[order[starts]], "records": blobs})

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for columns in map(fingerprint_fn, slices(batch)):
                buffer.append(np.zeros(len(columns["key"]), record_dtype))
                for field in fields:
                    buffer[-1][field] = columns[field]
                if sum(map(len, buffer)) >= MAX_BUFFERED_RECORDS:
                    records, buffer = np.concatenate(buffer), []
                    yield pack_records(records)
        if buffer:
            yield pack_records(np.concatenate(buffer))

    def reduce_group(group: pa.Table) -> pa.Table:
        records = from_binary_array(group["records"].combine_chunks(), record_dtype)[
            0
        ].copy()
        _assign_leaders(records, fields)
        duplicates = np.flatnonzero(records["role"] != ALONE)
        return pa.table(
            [
                *(records[field][duplicates] for field in fields),
                records["role"][duplicates] == LEADS,
            ],
            schema,
        )

    packed_df = df.mapInArrow(map_partition, "group bigint, records binary")
    return packed_df.groupBy("group").applyInArrow(
        reduce_group, from_arrow_schema(schema)
    )
