"""Read cells from legacy Excel workbooks (.xls): BIFF8 records inside a compound file.

Microsoft specifies the two formats in [MS-XLS] and [MS-CFB].
"""

import io
import struct
from collections.abc import Iterator, Sequence

_LAST_SECTOR = 0xFFFFFFFA
_SMALL_SECTOR_BYTES = 64
# The BIFF8 record types this parser handles.
_BEGIN = 0x809
_END = 0x0A
_SHEET = 0x85
_STRINGS = 0xFC
_CONTINUE = 0x3C
_PASSWORD = 0x2F
_SHARED_TEXT = 0xFD
_TEXT = 0x204
_NUMBER = 0x203
_COMPACT = 0x27E
_COMPACT_RUN = 0xBD
_TRUTH = 0x205
_FORMULA, _FORMULA_TEXT = 0x06, 0x207


def _unpack_uint32s(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data)


def _read_sector_chain(
    buffer: bytes, sector_size: int, fat: Sequence[int], sector: int, length: int = 0
) -> bytes:
    """Concatenate the FAT chain starting at `sector`. It must contain at least `length` bytes."""
    parts = []
    while sector <= _LAST_SECTOR and len(parts) <= len(fat):
        parts.append(buffer[sector * sector_size : (sector + 1) * sector_size])
        sector = fat[sector]
    data = b"".join(parts)
    if sector <= _LAST_SECTOR or len(data) < (length or len(parts) * sector_size):
        raise ValueError("A chain of sectors loops or is cut short.")
    return data


def _read_workbook_stream(content: bytes) -> bytes:
    size = 2 ** struct.unpack_from("<H", content, 30)[0]
    num_fat, dir_start, _, mini_cutoff, mini_fat_start, _, difat_sector, num_difat = (
        _unpack_uint32s(content[44:76])
    )
    body, fat_sectors = content[size:], list(_unpack_uint32s(content[76:512]))
    for _ in range(min(num_difat, len(body) // size)):
        *difat_entries, difat_sector = _unpack_uint32s(
            body[difat_sector * size : (difat_sector + 1) * size]
        )
        fat_sectors += difat_entries
    fat = [
        n
        for sector in fat_sectors[:num_fat]
        for n in struct.unpack_from(f"<{size // 4}I", body, sector * size)
    ]
    entries = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(body, size, fat, dir_start)
        )
    )
    streams = {
        name[: max(name_len - 2, 0)].decode("utf-16-le").lower(): extent
        for name, name_len, *extent in entries
    }
    start, length = streams["workbook"]
    if length >= mini_cutoff:
        return _read_sector_chain(body, size, fat, start, length)
    mini_fat = _unpack_uint32s(_read_sector_chain(body, size, fat, mini_fat_start))
    return _read_sector_chain(
        _read_sector_chain(body, size, fat, *entries[0][2:]),
        _SMALL_SECTOR_BYTES,
        mini_fat,
        start,
        length,
    )


class _Record:
    """A sequential reader over a BIFF record and its CONTINUE records."""

    def __init__(self, kind: int, parts: Sequence[bytes]) -> None:
        self.kind = kind
        self._later = map(io.BytesIO, parts)
        self._part = next(self._later)

    def take(self, fmt: str) -> tuple:
        size, data = struct.calcsize(f"<{fmt}"), b""
        while len(data := data + self._part.read(size - len(data))) < size:
            self._part = next(self._later)
        return struct.unpack(f"<{fmt}", data)

    def text(self) -> str:
        """Read a string. Each CONTINUE record it spans has its own flag for one- or two-byte characters."""
        remaining, flags = self.take("HB")
        trailer_size = (4 * self.take("H")[0] if flags & 8 else 0) + (
            self.take("I")[0] if flags & 4 else 0
        )
        utf16_bytes = b""
        while True:
            data = self._part.read(remaining << (flags & 1))
            utf16_bytes += (
                data if flags & 1 else data.decode("latin-1").encode("utf-16-le")
            )
            if not (remaining := remaining - (len(data) >> (flags & 1))):
                self.take(f"{trailer_size}x")
                return utf16_bytes.decode("utf-16-le")
            (flags,) = self.take("B")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[_Record, int]]:
    """Yield each record of the substream at `offset` with its length, skipping embedded charts."""
    depth = 0
    while True:
        kind = struct.unpack_from("<H", stream, offset)[0]
        parts = []
        while not parts or stream[offset : offset + 2] == _CONTINUE.to_bytes(
            2, "little"
        ):
            (length,) = struct.unpack_from("<H", stream, offset + 2)
            parts.append(stream[offset + 4 : (offset := offset + 4 + length)])
        depth += (kind == _BEGIN) - (kind == _END)
        if kind == _PASSWORD or (depth < 1 and kind != _END):
            raise ValueError("The workbook is encrypted or has no records.")
        if depth < 1:
            return
        if depth == 1:
            yield _Record(kind, parts), len(parts[0])


def _decode_rk_number(bits: int) -> float:
    number = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    )
    return number / 100 if bits & 1 else float(number)


def _values(
    record: _Record, length: int, shared_strings: Sequence[str]
) -> list[str | float | bool]:
    """Decode a cell record into values for consecutive columns, starting at the record's own column."""
    if record.kind in (_COMPACT, _COMPACT_RUN):
        return [
            _decode_rk_number(*record.take("2xi")) for _ in range((length - 4) // 6)
        ]
    record.take("2x")
    if record.kind in (_TEXT, _SHARED_TEXT):
        return [
            (
                record.text()
                if record.kind == _TEXT
                else shared_strings[record.take("I")[0]]
            )
        ]
    if record.kind == _TRUTH:
        value, is_error = record.take("??")
        return [] if is_error else [value]
    (raw_value,) = record.take("8s")
    if record.kind == _FORMULA and raw_value.endswith(b"\xff\xff"):
        return [bool(raw_value[2])] if raw_value[0] == 1 else []
    return list(struct.unpack("<d", raw_value))


def first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str | float | bool]]]:
    """Yield (row number, values by column) for each row of the first sheet. Rows and columns are 1-based."""
    stream = _read_workbook_stream(content)
    sheet_offsets = []
    shared_strings = []
    rows = {}
    for record, _ in _iter_records(stream, 0):
        if record.kind == _SHEET:
            sheet_offsets += record.take("I")
        elif record.kind == _STRINGS:
            shared_strings = [record.text() for _ in range(*record.take("4xI"))]
    cells, column = {}, 0
    for record, length in _iter_records(stream, sheet_offsets[0]):
        if record.kind in (
            _SHARED_TEXT,
            _TEXT,
            _NUMBER,
            _COMPACT,
            _COMPACT_RUN,
            _TRUTH,
            _FORMULA,
        ):
            row, column = record.take("HH")
            cells = rows.setdefault(row + 1, {})
            cells.update(enumerate(_values(record, length, shared_strings), column + 1))
        elif record.kind == _FORMULA_TEXT:
            cells[column + 1] = record.text()
    yield from rows.items()
