"""Column functions that process Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.columns import ColumnOrName, as_column, as_struct
from tallymill.tensors import SLICE_BYTES, iter_text_slices

TextBatchFunction = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


def map_text_batches(
    batch_fn: TextBatchFunction,
    schema: str,
    text: ColumnOrName,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn(texts, *extra_columns)`` as an Arrow UDF and return a struct column.

    ``batch_fn`` returns a mapping of field names to values. Null texts are passed as empty strings.
    """
    fields = list(to_arrow_schema(as_struct(schema)))

    def to_arrow_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                outputs = batch_fn(*batch[row_slice].flatten())
                arrays = [
                    to_arrow_array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = [coalesce(as_column(text), lit("")), *extra_columns]
    input_struct = struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    return arrow_udf(process_batches, as_struct(schema))(input_struct)


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of ``texts`` and the byte length of each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
