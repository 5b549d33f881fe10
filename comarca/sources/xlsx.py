"""Stream cells from Office Open XML workbooks (.xlsx) row by row, without loading the whole sheet into memory."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

WORKBOOK_MEMBER = "xl/workbook.xml"


def first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str | float | bool]]]:
    """Yield (row number, values by column) for each row of the first sheet. Rows and columns are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared_strings, row_number = _read_shared_strings(archive), 0
        for row in _iter_elements(archive, _find_first_sheet_path(archive), "row"):
            row_number = int(row.get("r", row_number + 1))
            yield row_number, _parse_row_cells(row, shared_strings)


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_shared_strings(archive: zipfile.ZipFile) -> list[str]:
    member = "xl/sharedStrings.xml"
    return (
        list(map(_extract_text, _iter_elements(archive, member, "si")))
        if member in archive.namelist()
        else []
    )


def _find_first_sheet_path(archive: zipfile.ZipFile) -> str:
    relationships = _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {
        rel.get("Id"): posixpath.join("/xl", rel.attrib["Target"])
        for rel in relationships
    }
    sheets = _iter_elements(archive, WORKBOOK_MEMBER, "sheet")
    rel_ids = [
        rel_id
        for sheet in sheets
        for name, rel_id in sheet.items()
        if name.endswith("}id")
    ]
    return posixpath.normpath(targets[rel_ids[0]]).lstrip("/")


def _unescape_text(text: str) -> str:
    """Decode escapes such as _x000D_, which stand for characters that XML cannot represent."""
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        _unescape_text(node.text or "")
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.findall(path)
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str | float | bool]:
    values, column = {}, 0
    for cell in row:
        letters = re.match("[A-Z]{0,3}", cell.get("r", "")).group()
        column = (
            sum(
                26**i * (ord(letter) - 64) for i, letter in enumerate(reversed(letters))
            )
            or column + 1
        )
        values[column] = _parse_cell_value(cell, shared_strings)
    return values


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | float | bool:
    match cell.get("t", "n"), cell.findtext("{*}v", ""):
        case "inlineStr", _:
            return "".join(map(_extract_text, cell.findall("{*}is")))
        case ("e", _) | (_, ""):
            return ""
        case "s", index:
            return shared_strings[int(index)]
        case "n", number:
            return float(number)
        case "b", boolean:
            return boolean in ("1", "true")
        case _, text:
            return _unescape_text(text)
