"""Helpers for adding columns computed from batches of text in Arrow UDFs."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattmend.llm.arrays import slice_by_size

MAX_BATCH_BYTES = 1 << 20

BatchFunction = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with input columns."""
    return f"_{uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    schema: str,
    build: Callable[[], BatchFunction],
    *inputs: Column,
    portion: int = MAX_BATCH_BYTES,
    by_length: bool = False,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``inputs``. Only ``inputs`` are sent from the JVM to Python.

    ``build`` is a factory that is broadcast and called once per Python worker. The batch function it returns takes
    one Arrow array per input and returns one array per output column. To bound memory use, the total length of the
    first input is at most ``portion`` per call, unless a single row exceeds that limit. ``by_length`` batches rows
    of similar length together.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"build": cloudpickle.dumps(build)}
    )

    def compute_in_chunks(arrays: Sequence[pa.Array]) -> Iterator[pa.StructArray]:
        if "compute" not in broadcast_state.value:
            broadcast_state.value["compute"] = pickle.loads(
                broadcast_state.value["build"]
            )()
        for row_slice in slice_by_size(_lengths(arrays[0]), portion):
            results = broadcast_state.value["compute"](
                *(array[row_slice] for array in arrays)
            )
            result_arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(result_arrays, fields=fields)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            if by_length:
                order = np.argsort(_lengths(batch.field(0)))
                yield pa.concat_arrays(
                    list(compute_in_chunks(batch.take(order).flatten()))
                ).take(np.argsort(order))
            else:
                yield from compute_in_chunks(batch.flatten())

    # Mark the UDF nondeterministic so that Spark does not evaluate it a second time for a filter on its output.
    compute_udf = F.arrow_udf(evaluate, result_type).asNondeterministic()
    result_col = temp_column_name()
    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    computed_df = df.withColumn(result_col, compute_udf(input_struct))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def replace_spans(docs: DataFrame, text: str, spans: Column) -> DataFrame:
    """Replace each span in the ``text`` column with its mask.

    ``spans`` is an array of ``start``, ``end`` and ``mask`` structs, sorted by start, with offsets in code points.
    Overlapping spans are merged and use the first span's mask. Texts without spans, including nulls, are unchanged.
    """
    result_col = temp_column_name()
    has_spans = F.size(spans) > 0

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> list[list]:
        return [
            [
                mask_spans(*row) if row[1] else None
                for row in zip(texts.to_pylist(), span_lists.to_pylist())
            ]
        ]

    masked_df = with_computed_columns(
        docs,
        f"{result_col} string",
        lambda: mask_batch,
        F.when(has_spans, sanitize_text(text)),
        spans,
    )
    return masked_df.withColumn(text, F.coalesce(result_col, text)).drop(result_col)


def mask_spans(text: str, spans: list[dict]) -> str:
    """Replace the spans in a single string with their masks. See :func:`replace_spans`."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["mask"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
