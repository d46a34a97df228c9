"""Conversions between Arrow and the two row formats a fold accepts: dictionaries and NumPy structured arrays."""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

Row = dict[str, Any]


class Outputs(NamedTuple):
    """The indexes of the rows emitted by a fold, and their values for each output column."""

    indexes: Sequence[int] = ()
    columns: Mapping[str, Sequence] | None = None


def as_dicts(rows: np.ndarray) -> list[Row]:
    return [dict(zip(rows.dtype.names, values)) for values in rows.tolist()]


def as_array(rows: Sequence[Row], dtype: np.dtype) -> np.ndarray:
    """Convert dictionaries to a structured array, filling missing fields with zero."""
    return np.array(
        [tuple(row.get(name, 0) for name in dtype.names) for row in rows], dtype
    )


def array_of(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns of a batch to a structured array, replacing nulls with zero."""
    values = {name: batch[name].fill_null(0).to_numpy() for name in columns}
    rows = np.empty(
        len(batch), [(name, column.dtype) for name, column in values.items()]
    )
    for name, column in values.items():
        rows[name] = column
    return rows


def dicts_of(batch: pa.RecordBatch, columns: Sequence[str]) -> list[Row]:
    rows: list[Row] = [{} for _ in range(len(batch))]
    for name in columns:
        for row, value in zip(rows, to_python_list(batch[name])):
            row[name] = value
    return rows


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, much faster than `to_pylist` for numeric or mostly null columns."""
    non_null = values.drop_null()
    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    converted = non_null.to_numpy().tolist() if is_numeric else non_null.to_pylist()
    if len(converted) == len(values):
        return converted
    remaining = iter(converted)
    return [
        next(remaining) if valid else None
        for valid in np.asarray(values.is_valid()).tolist()
    ]


def to_struct(outputs: Sequence[Outputs], struct_type: pa.StructType) -> pa.Array:
    """Concatenate the values of several outputs into one Arrow struct array."""
    columns = [
        _to_arrow([output.columns[field.name] for output in outputs], field.type)
        for field in struct_type
    ]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def _to_arrow(chunks: list[Sequence], arrow_type: pa.DataType) -> pa.Array:
    if not chunks or not isinstance(chunks[0], np.ndarray):
        return pa.array(chain.from_iterable(chunks), arrow_type)
    values = np.concatenate(chunks, dtype=chunks[0].dtype)
    if values.dtype.names is None:
        return pa.array(values, arrow_type)
    fields = list(arrow_type)
    return pa.StructArray.from_arrays(
        [pa.array(values[field.name].copy()) for field in fields], fields=fields
    )
