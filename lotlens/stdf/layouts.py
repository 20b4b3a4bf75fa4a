"""STDF record layouts and their Spark types, parsed from specification files such as `specs/v4.toml`."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from importlib import resources

import numpy as np
from pyspark.sql import SparkSession

from lotlens.sources import filesystem

UNKNOWN_RECORD = "UNK"
UNREAD_TAIL = "unread_tail"

# Fixed-width numeric types, mapped to their little-endian NumPy dtype and a Spark type that covers their range.
NUMBER_TYPES = {
    "U1": ("u1", "int"),
    "U2": ("<u2", "int"),
    "U4": ("<u4", "bigint"),
    "U8": ("<u8", "decimal(20,0)"),
    "I1": ("i1", "int"),
    "I2": ("<i2", "int"),
    "I4": ("<i4", "int"),
    "I8": ("<i8", "bigint"),
    "R4": ("<f4", "float"),
    "R8": ("<f8", "double"),
    "B1": ("u1", "int"),
    "N1": ("u1", "int"),
}

# Variable-length text, byte and bit strings, mapped to the type of their length prefix.
LENGTH_PREFIXES = {"Cn": "U1", "Sn": "U2", "Bn": "U1", "Dn": "U2"}
TEXT_TYPES = ("C1", "Cn", "Sn")

# The type codes of the values in a Vn field. Code 0 is padding and has no value.
VALUE_CODES = {
    1: "U1",
    2: "U2",
    3: "U4",
    4: "I1",
    5: "I2",
    6: "I4",
    7: "R4",
    8: "R8",
    10: "Cn",
    11: "Bn",
    12: "Dn",
    13: "N1",
}

SPARK_TYPES = {
    **{kind: spark_type for kind, (_, spark_type) in NUMBER_TYPES.items()},
    **dict.fromkeys(TEXT_TYPES, "string"),
    "Bn": "binary",
    "Dn": "struct<bits: int, data: binary>",
    "Vn": "array<struct<code: int, number: double, text: string, bits: int, data: binary>>",
}

_FIELD_PATTERN = re.compile(r"(\w+):(\w+)(?:\[(\w+)\])?")


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    count: str | None = None

    @property
    def spark_type(self) -> str:
        return (
            f"array<{SPARK_TYPES[self.kind]}>" if self.count else SPARK_TYPES[self.kind]
        )

    @property
    def spare_name(self) -> str:
        """Column name for the unused high nibble of a nibble field's last byte."""
        return f"{self.name}_spare"


@dataclass(frozen=True)
class Layout:
    name: str
    rec_typ: int
    rec_sub: int
    fields: tuple[Field, ...]

    def select(self, names: Sequence[str] | None) -> tuple[Field, ...]:
        """Return the named fields, or all fields if `names` is None."""
        by_name = {field.name: field for field in self.fields}
        return self.fields if names is None else tuple(by_name[name] for name in names)

    def leftovers(self) -> tuple[Field, ...]:
        """Return the columns for data outside any field: spare nibbles and bytes after the last complete field."""
        spare_fields = (
            Field(field.spare_name, "N1") for field in self.fields if field.kind == "N1"
        )
        return (*spare_fields, Field(UNREAD_TAIL, "Bn"))


Layouts = dict[str, Layout]


def parse_layouts(specification: str) -> Layouts:
    """Parse layouts from a TOML specification. Raises `ValueError` for an invalid field definition."""
    layouts = {}
    for name, entry in tomllib.loads(specification).items():
        fields: dict[str, Field] = {}
        for token in entry["fields"].split():
            match = _FIELD_PATTERN.fullmatch(token)
            field = Field(*match.groups()) if match else None
            if field is None or field.kind not in SPARK_TYPES or field.name in fields:
                raise ValueError(f"{name}: {token} is not a new field of a known type")
            count_field = fields.get(field.count)
            if field.count and (
                count_field is None
                or count_field.count
                or count_field.kind not in ("U1", "U2", "U4")
            ):
                raise ValueError(
                    f"{name}: the length of {field.name} must be an earlier unsigned field"
                )
            fields[field.name] = field
        layouts[name] = Layout(name, *entry["code"], tuple(fields.values()))
    return layouts


def load_layouts(spark: SparkSession, path: str) -> Layouts:
    """Load layouts from a file. Use `standard_layouts() | load_layouts(...)` to extend or override the defaults."""
    return parse_layouts(filesystem.read_text(spark, path))


def load_packaged_layouts(file_name: str) -> Layouts:
    return parse_layouts(
        (resources.files("lotlens.stdf") / "specs" / file_name).read_text("utf-8")
    )


@cache
def standard_layouts() -> Layouts:
    return load_packaged_layouts("v4.toml")


def build_name_lookup(layouts: Layouts) -> tuple[list[str], np.ndarray]:
    """Return the record names (`UNK` first) and a lookup array from `256 * type + subtype` to name index."""
    lookup = np.zeros(1 << 16, np.int32)
    for index, layout in enumerate(layouts.values(), 1):
        lookup[layout.rec_typ * 256 + layout.rec_sub] = index
    return [UNKNOWN_RECORD, *layouts], lookup
