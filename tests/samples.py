"""Small synthetic sample data in each input format that the jobs read."""

import io
import zipfile
from datetime import datetime
from pathlib import Path

from comarca.sources.datasets import DATASETS, SCHEMAS
from tests.support import make_df

LOOKUP_CSV = "CODAUTO;NAME;CPRO;NAME\n1;Uplands, The;1;North\n2;Coast;10;West\n"
DOWNLOADS = {
    "pobmun2009.csv": """Title;;;;;;
CPRO;PROVINCIA;CMUN;NOMBRE;POB09;HOMBRES;MUJERES
1;North;2;"Mill; The (Old)";2.467;1.234;1.233
10;West;2;Ford;9;4;5
""",
    "economic_sector_province.csv": """Provincias;Sector;Periodo;Total
Total Nacional;Farming;2009T1;99
01 North;Farming;2009T1;12,5
01 North;Farming;2009T2;2
""",
    "death_causes_province.csv": """Causa;Sexo;Provincias;Periodo;Total
007  Fever;Total;01 North;2009;1.000
007  Fever;Total;10: West;2009;..
""",
}


def write_files(base_dir, country, files):
    """Write text or binary files to the country's partition directory and return the base path."""
    partition_dir = Path(base_dir, f"country_id={country}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (partition_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def source_lines(spark, files_by_country):
    """Build a DataFrame of numbered lines from each country's files."""
    rows = [
        (country, name, line_no, line)
        for country, files in files_by_country.items()
        for name, text in files.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    return make_df(spark, SCHEMAS["source_lines"], rows)


def raw_geography(spark, *countries):
    """Build a raw geography DataFrame with the LOOKUP_CSV rows repeated for each country."""
    lines = list(enumerate(LOOKUP_CSV.splitlines()[1:]))
    return make_df(
        spark,
        SCHEMAS["raw_geography"],
        [(c, line_no, *line.split(";")) for c in countries for line_no, line in lines],
    )


def staged_rows(country, total=10, deaths_province="01"):
    """Return one sample row per staged dataset, keyed by dataset name."""
    return {
        "geography": [(country, 1, 1, "Uplands", "01", "North")],
        "population": [
            (country, 1, "01", "North", 2, "Mill", total, 4, total - 4, 2020)
        ],
        "sector": [(country, 1, "01", "North", "Farming", 2020, 12.5)],
        "deaths": [
            (country, 1, "Total", 2020, total, deaths_province, "North", "007", "Fever")
        ],
    }


def build_staged_tables(spark, *country_samples):
    """Combine `staged_rows` results into one DataFrame per staged dataset."""
    return {
        name: make_df(
            spark,
            SCHEMAS[f"staged_{name}"],
            [row for sample in country_samples for row in sample[name]],
        )
        for name in DATASETS
    }


def update(
    update_id, total, *, country=1, year=2020, day=1, kind="row", municipality=2
):
    """Build an update feed row published on the given day of March 2025 and received on March 2."""
    published_at = datetime(2025, 3, day) if day else None
    return (
        update_id,
        country,
        kind,
        1,
        municipality,
        year,
        total,
        4,
        total - 4,
        published_at,
        datetime(2025, 3, 2),
    )


def workbook(sheets, shared_strings=()):
    """Build an XLSX file as bytes from XML fragments for each sheet's rows and each shared string."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(f'<sheet r:id="r{sheet_id}"/>' for sheet_id in sheet_ids)
    relationships_xml = "".join(
        f'<Relationship Id="r{sheet_id}" Target="worksheets/sheet{sheet_id}.xml"/>'
        for sheet_id in sheet_ids
    )
    strings_xml = "".join(f"<si>{string}</si>" for string in shared_strings)
    parts = {
        "workbook.xml": f"<workbook {main_ns} {relationships_ns}><sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "sharedStrings.xml": f"<sst {main_ns}>{strings_xml}</sst>",
    }
    for sheet_id, rows_xml in zip(sheet_ids, sheets):
        parts[f"worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()
