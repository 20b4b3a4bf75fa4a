"""Record-by-record reference STDF reader, used to validate the columnar reader."""

from __future__ import annotations

import io
import struct
from dataclasses import dataclass, field

from lotlens.stdf.layouts import Layouts, standard_layouts

STRUCT_FORMATS = dict(
    zip("U1 U2 U4 U8 I1 I2 I4 I8 R4 R8 B1".split(), "BHIQbhiqfdB", strict=True)
)
GENERIC_KINDS = (None, "U1", "U2", "U4", "I1", "I2", "I4", "R4", "R8")


@dataclass
class Record:
    index: int
    name: str
    code: tuple[int, int]
    body: bytes
    big_endian: bool
    fields: dict = field(default_factory=dict)
    little_endian_body: bytes = b""

    def __getitem__(self, name):
        return self.fields.get(name)

    def little_endian_bytes(self) -> bytes:
        body = (
            b"\x02" + self.body[1:]
            if self.name == "FAR" and self.body
            else self.little_endian_body
        )
        return pack_record(*self.code, body)


class _BodyReader:
    """Decode values from a record body and accumulate their little-endian encoding in `mirror`."""

    def __init__(self, content: bytes, order: str):
        self.stream = io.BytesIO(content)
        self.order = order
        self.mirror = b""

    def raw(self, size: int) -> bytes:
        data = self.stream.read(size)
        self.mirror += data
        return data

    def value(self, kind: str):
        if kind in STRUCT_FORMATS:
            data = self.stream.read(struct.calcsize(STRUCT_FORMATS[kind]))
            self.mirror += data[::-1] if self.order == ">" else data
            return struct.unpack(self.order + STRUCT_FORMATS[kind], data)[0]
        if kind == "Vn":
            kinds = (GENERIC_KINDS[self.value("U1")] for _ in range(self.value("U2")))
            return [self.value(kind) for kind in kinds if kind]
        size = 1 if kind == "C1" else self.value("U2" if kind in ("Sn", "Dn") else "U1")
        data = self.raw((size + 7) // 8 if kind == "Dn" else size)
        return data if kind in ("Bn", "Dn") else data.decode("latin-1")

    def array(self, kind: str, count: int) -> list:
        if kind == "N1":
            return [
                nibble
                for byte in self.raw((count + 1) // 2)
                for nibble in (byte % 16, byte // 16)
            ][:count]
        return [self.value(kind) for _ in range(count)]


def pack_record(rec_typ: int, rec_sub: int, body: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}HBB", len(body), rec_typ, rec_sub) + body


def pack_text(text: str) -> bytes:
    return bytes([len(text)]) + text.encode("latin-1")


def read_log(content: bytes, layouts: Layouts | None = None) -> list[Record]:
    if len(content) < 6 or content[2:5] not in (b"\0\x0a\x01", b"\0\x0a\x02"):
        return []
    layouts_by_code = {
        (layout.rec_typ, layout.rec_sub): layout
        for layout in (layouts or standard_layouts()).values()
    }
    order = ">" if content[4] == 1 else "<"
    records = []
    offset = 0
    while offset + 4 <= len(content):
        size, *code = struct.unpack_from(f"{order}HBB", content, offset)
        offset += 4 + size
        if offset > len(content):
            break
        layout, body = layouts_by_code.get(tuple(code)), content[offset - size : offset]
        record = Record(
            len(records),
            layout.name if layout else "UNK",
            tuple(code),
            body,
            order == ">",
        )
        reader = _BodyReader(body, order)
        for spec in layout.fields if layout else ():
            if reader.stream.tell() < size:
                value = (
                    reader.array(spec.kind, record[spec.count])
                    if spec.count
                    else reader.value(spec.kind)
                )
                record.fields[spec.name] = value
        record.little_endian_body = reader.mirror
        records.append(record)
    return records
