"""Parse a downloaded file's bytes into delimited text records. This is the part of ingestion that runs in Python."""

import gzip
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from xml.etree import ElementTree

from comarca.sources import xls, xlsx

# Magic bytes that identify each binary format.
SIGNATURES = {
    "xlsx": b"PK\x03\x04",
    "xls": b"\xd0\xcf\x11\xe0",
    "gzip": b"\x1f\x8b",
    "pdf": b"%PDF",
}
WORKBOOK_FORMATS = ("xlsx", "xls")
_DAMAGE = (
    OSError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    struct.error,
    zlib.error,
    zipfile.BadZipFile,
)
_QUOTED_TEXT = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class RecordReader:
    """Reads files as delimited text records. `decimal_mark` is used to format numeric workbook cells."""

    separator: str
    encoding: str = "UTF-8"
    decimal_mark: str = "."

    def read(self, content: bytes | None, file_format: str) -> Iterator[tuple]:
        """Yield each record's number, text and field count (workbooks only), then a trailer row with any error."""
        error = (
            "not_fetched"
            if content is None
            else "unsupported" if file_format == "pdf" else None
        )
        if error is None:
            parse_records = (
                self._sheet_records
                if file_format in WORKBOOK_FORMATS
                else self._text_records
            )
            try:
                yield from (
                    (*record, None) for record in parse_records(content, file_format)
                )
            except (*_DAMAGE, ElementTree.ParseError):
                error = "damaged"
        yield None, None, None, error

    def _field(self, value: str | float | bool) -> str:
        if isinstance(value, bool):
            return str(value).upper()
        if isinstance(value, float):
            value = f"{Decimal(repr(value + 0.0)).normalize():f}".replace(
                ".", self.decimal_mark
            )
        needs_quotes = any(char in value for char in (self.separator, '"', "\r", "\n"))
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def _sheet_records(
        self, content: bytes, file_format: str
    ) -> Iterator[tuple[int, str, int]]:
        for row_number, cells in (xlsx if file_format == "xlsx" else xls).first_sheet(
            content
        ):
            if field_count := max(
                (column for column, value in cells.items() if value != ""), default=0
            ):
                fields = (
                    self._field(cells.get(column + 1, ""))
                    for column in range(field_count)
                )
                yield row_number, self.separator.join(fields), field_count

    def _text_records(
        self, content: bytes, file_format: str
    ) -> Iterator[tuple[int, str, None]]:
        stream = (
            gzip.open(io.BytesIO(content))
            if file_format == "gzip"
            else io.BytesIO(content)
        )
        codec = "utf-8-sig" if self.encoding.upper() == "UTF-8" else self.encoding
        records = filter(
            None, self._joined_lines(io.TextIOWrapper(stream, codec, newline="\n"))
        )
        return (
            (record_number, record, None)
            for record_number, record in enumerate(records, 1)
        )

    def _joined_lines(self, lines: Iterator[str]) -> Iterator[str]:
        """Yield records without their line terminators, joining lines that break inside a quoted field."""
        separator = re.escape(self.separator)
        field_pattern = f'(?:"{_QUOTED_TEXT}"|(?!")[^{separator}]*+)'
        ends_in_quotes = re.compile(
            f'(?:{field_pattern}{separator})*+"{_QUOTED_TEXT}'
        ).fullmatch
        buffer = []
        for line in lines:
            if ends_in_quotes(f'"{line}' if buffer else line):
                buffer.append(line)
            else:
                yield "".join(
                    [
                        *buffer,
                        line[:-2] if line.endswith("\r\n") else line.removesuffix("\n"),
                    ]
                )
                buffer = []
        yield "".join(buffer)
