"""Encode Arrow columns as little-endian STDF records, vectorized across records one field at a time.

A value that does not fit its field raises an error rather than being truncated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotlens.stdf.decoding import binary_array, binary_parts, offsets_of, scatter
from lotlens.stdf.layouts import (
    LENGTH_PREFIXES,
    NUMBER_TYPES,
    TEXT_TYPES,
    UNREAD_TAIL,
    VALUE_CODES,
    Field,
    Layout,
)


def concatenate(*columns: pa.Array | pa.Scalar) -> pa.Array:
    """Concatenate binary columns row by row, treating nulls as empty."""
    return pc.binary_join_element_wise(
        *columns, pa.scalar(b"", pa.large_binary()), null_handling="replace"
    )


def _to_numeric_array(kind: str, values: pa.Array) -> np.ndarray:
    numbers = values.cast(pa.from_numpy_dtype(NUMBER_TYPES[kind][0])).to_numpy()
    if kind == "N1" and (numbers > 0x0F).any():
        raise ValueError("A nibble must lie between 0 and 15")
    return numbers


def _encode_latin1(strings: pa.Array) -> pa.Array:
    utf8, _ = binary_parts(strings)
    return binary_array(
        utf8.tobytes().decode().encode("latin-1"),
        offsets_of(pc.utf8_length(strings).to_numpy()),
    )


def _encode_values(kind: str, values: pa.Array) -> pa.Array:
    """Encode each value as the STDF data type `kind`. Values must not be null."""
    if kind in NUMBER_TYPES:
        numbers = _to_numeric_array(kind, values)
        return binary_array(
            numbers.tobytes(), np.arange(len(numbers) + 1) * numbers.itemsize
        )
    if kind == "Vn":
        return concatenate(
            _encode_values("U2", pc.list_value_length(values)),
            _concat_list_entries(_encode_tagged_values(values.flatten()), values),
        )
    if kind == "Dn":
        return concatenate(
            _encode_values("U2", pc.struct_field(values, "bits")),
            _raw(pc.struct_field(values, "data")),
        )
    payload = _encode_latin1(values) if kind in TEXT_TYPES else _raw(values)
    if kind != "C1":
        return concatenate(
            _encode_values(LENGTH_PREFIXES[kind], pc.binary_length(payload)), payload
        )
    if (pc.binary_length(payload).to_numpy() != 1).any():
        raise ValueError("A C1 field holds exactly one character")
    return payload


def _raw(values: pa.Array) -> pa.Array:
    return values.cast(pa.large_binary())


def _encode_tagged_values(entries: pa.Array) -> pa.Array:
    codes = pc.struct_field(entries, "code")
    columns = [_encode_values("U1", codes)]
    for code in set(codes.to_pylist()) - {0}:
        kind = VALUE_CODES[code]
        indices = np.flatnonzero(codes.to_numpy() == code)
        selected = entries.take(indices)
        values = (
            selected
            if kind == "Dn"
            else pc.struct_field(
                selected, {"Cn": "text", "Bn": "data"}.get(kind, "number")
            )
        )
        encoded = _encode_values(kind, values)
        columns.append(
            scatter(
                (
                    _fill_padding_nibble(encoded, selected, "bits")
                    if kind == "N1"
                    else encoded
                ),
                indices,
                len(entries),
            )
        )
    return concatenate(*columns)


def _concat_list_entries(entries: pa.Array, lists: pa.Array) -> pa.Array:
    """Concatenate the flattened, encoded `entries` into one binary value per list."""
    data, offsets = binary_parts(entries)
    return binary_array(
        data, offsets[offsets_of(pc.list_value_length(lists).to_numpy())]
    )


def _encode_nibble_arrays(lists: pa.Array) -> pa.Array:
    counts = pc.list_value_length(lists).to_numpy()
    offsets = offsets_of((counts + 1) // 2)
    padded = np.zeros(2 * offsets[-1], np.uint8)
    nibbles = _to_numeric_array("N1", lists.flatten())
    padded[
        np.repeat(2 * offsets[:-1] - offsets_of(counts)[:-1], counts)
        + np.arange(len(nibbles))
    ] = nibbles
    return binary_array(padded[0::2] | (padded[1::2] << 4), offsets)


def _fill_padding_nibble(
    nibbles: pa.Array, records: pa.StructArray, name: str, counts: np.ndarray | int = 1
) -> pa.Array:
    """Set the padding nibble of values with an odd nibble count from the column `name`, if it exists."""
    if name not in records.type.names:
        return nibbles
    padding = _to_numeric_array("N1", pc.struct_field(records, name).fill_null(0))
    data, offsets = binary_parts(nibbles)
    data = data.copy()
    indices = np.flatnonzero(padding * (counts % 2))
    data[offsets[indices + 1] - 1] |= padding[indices] << 4
    return binary_array(data, offsets)


def _encode_field(field: Field, records: pa.StructArray) -> pa.Array:
    values = pc.struct_field(records, field.name)
    if not field.count:
        return _fill_padding_nibble(
            _encode_values(field.kind, values), records, field.spare_name
        )
    counts = pc.list_value_length(values).to_numpy()
    if (counts != pc.struct_field(records, field.count).to_numpy()).any():
        raise ValueError(f"{field.name} must have {field.count} entries")
    if field.kind == "N1":
        return _fill_padding_nibble(
            _encode_nibble_arrays(values), records, field.spare_name, counts
        )
    return _concat_list_entries(_encode_values(field.kind, values.flatten()), values)


def encode_records(layout: Layout, records: pa.StructArray) -> pa.Array:
    """Encode each record's header and body. Fields end at the first null or missing one; any unread tail follows."""
    num_records = len(records)
    field_names = set(records.type.names)
    columns = [binary_array(b"", np.zeros(num_records + 1))]
    is_active = np.ones(num_records, bool)
    for field in layout.fields:
        has_value = (
            pc.struct_field(records, field.name).is_valid()
            if field.name in field_names
            else np.zeros(num_records, bool)
        )
        has_value = np.asarray(has_value)
        if (has_value & ~is_active).any():
            raise ValueError(f"{layout.name}.{field.name} follows an omitted field")
        is_active = has_value
        if is_active.all():
            columns.append(_encode_field(field, records))
        elif is_active.any():
            columns.append(
                scatter(
                    _encode_field(field, records.filter(is_active)),
                    np.flatnonzero(is_active),
                    num_records,
                )
            )
    if UNREAD_TAIL in field_names:
        columns.append(_raw(pc.struct_field(records, UNREAD_TAIL)))
    bodies = concatenate(*columns)
    type_code = pa.scalar(bytes([layout.rec_typ, layout.rec_sub]), pa.large_binary())
    return concatenate(
        _encode_values("U2", pc.binary_length(bodies)), type_code, bodies
    )
