"""Small test datasets dense with edge cases. All of the data, including the corrupted text, is synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count, product

EM = "\N{EM SPACE}"
NEL = "\x85"
WIDE = "\N{IDEOGRAPHIC SPACE}"
NBSP = "\xa0"
NON_BMP_CHAR = "\N{MUSICAL SYMBOL G CLEF}"

NAMES = [
    None,
    "",
    " ",
    f"{EM}Mill{NEL}",
    "Mill, The (Old)",
    'Say "no"',
    '""',
    "a;b",
    "a|b",
    "nan",
    "RÍO",
    "\\N",
    "(,)",
]
LONG_NAMES = [
    "x" * 200,
    "x" * 201,
    NON_BMP_CHAR * 26,
    NON_BMP_CHAR * 100,
    NON_BMP_CHAR * 151,
    "line\nbreak",
    "two\r\nbreaks\r",
]
MISSING_COUNTS = [None, "", "..", "nan", " No ne", f"{WIDE}", "n.a.n"]
VALID_COUNTS = [
    "0",
    "-15",
    "+7",
    "1.234",
    f"1{NBSP}234",
    " 10.0 ",
    "- 3",
    ".5",
    "000000000000000007",
    "100",
    "1234",
]
INVALID_COUNTS = [
    "12,5",
    "1e3",
    "-",
    "NaN",
    "1" * 19,
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1;2",
    "5\x01",
    "--1",
]
MEASURES = [
    None,
    "",
    "..",
    "-",
    "12,5",
    "1.234,50",
    ",5",
    "1,",
    "12.5",
    f"{EM}7 ",
    "1 2",
    "-3",
    "+.4",
    "1" * 16,
    ". 5",
]
LABELS = [
    None,
    "",
    " ",
    "28",
    "7",
    "280 North",
    "7–Isles",
    f"07:-{EM}Isles",
    "North",
    "nórth",
    "(Nort)h ",
    "Ea",
    ",",
]
SUBTOTAL_LABELS = [
    "Nacional",
    f"NACIONAL{NBSP}",
    "extranjero",
    "Total Nacional",
    " total NACIONAL",
]
CAUSES = [
    None,
    "",
    "007 One space",
    f"007{NBSP}\tOther  name",
    " 007  Fever",
    "007  ",
    "  007",
]
STAGED_CODES = [
    None,
    "",
    "xx",
    "12.5",
    "1.",
    "1.00",
    f"+1{EM}",
    "-1",
    "100",
    "9",
    "1" * 19,
    "3000000000",
]
STAGED_COUNTS = [None, 0, 0, -4, 70_000, 140_000, 2**31 - 1]
SHARES = [None, float("nan"), float("-inf"), 0.0, -1.0, 250.0]
INT32_OVERFLOW_COUNTS = [2**31, -(2**31) - 1]
FILE_NAMES = [
    "pobmun2012 a%20b=c#.csv",
    "pobmun.csv2015.bak",
    "Pobmun2013.csv",
    "pobmun0016.csv",
]
YEARLESS_FILE_NAMES = ["pobmun.csv", "pobmun.csv2"]

PROVINCES = {1: "North", 2: "East", 10: "West"}
YEARS = range(2018, 2025)
# Per country: the rate of edge-case values, and whether to include values that make cleaning or loading fail.
COUNTRY_FAULT_PROFILES = {
    1: (0.0, False),
    -2: (0.1, False),
    3: (0.05, True),
    2**40: (0.3, True),
    5: (0.9, True),
}


class _CountryDataGenerator:
    def __init__(self, country_id, rng, datasets):
        self.country_id = country_id
        self.rng = rng
        self.datasets = datasets
        self.dirt, self.faulty = COUNTRY_FAULT_PROFILES[country_id]
        self.line_numbers = count(1, 3)

    def pick(self, default, nonfatal=(), faults=()):
        edge_cases = [*nonfatal, *(faults if self.faulty else ())]
        return (
            self.rng.choice(edge_cases)
            if edge_cases and self.rng.random() < self.dirt
            else default
        )

    def add(self, dataset, *values, file_name=None):
        location = (
            (next(self.line_numbers),)
            if file_name is None
            else (file_name, next(self.line_numbers))
        )
        self.datasets[dataset].append((self.country_id, *location, *values))

    def download(self, file_name, fields, dirty=True):
        def format_field(value):
            should_quote = (
                ";" in value or value.startswith('"') or self.pick(False, [True])
            )
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        line = ";".join(format_field(value or "") for value in fields)
        self.add(
            "source_lines",
            self.pick(line, ["", line + ";"], ["7", " "]) if dirty else line,
            file_name=file_name,
        )

    def count(self, default):
        return self.pick(str(default), MISSING_COUNTS + VALID_COUNTS, INVALID_COUNTS)

    def code(self, default):
        return self.pick(str(default), MISSING_COUNTS, VALID_COUNTS + INVALID_COUNTS)

    def label(self, cpro):
        return self.pick(f"{cpro} - {PROVINCES[cpro]}", SUBTOTAL_LABELS, LABELS)

    def staged_code(self, cpro):
        return self.pick(f"{cpro:02}", [None, f" {cpro}.0"], STAGED_CODES)

    def staged_count(self, low, high):
        return self.pick(
            self.rng.randint(low, high), STAGED_COUNTS, INT32_OVERFLOW_COUNTS
        )

    def geography(self):
        for (cpro, name), is_duplicate in product(PROVINCES.items(), range(2)):
            autonomy_code = cpro % 2 + 1
            autonomy_name = self.pick("Coast, The", faults=NAMES)
            make_code = self.code if is_duplicate else str
            self.add(
                "raw_geography",
                make_code(autonomy_code),
                autonomy_name,
                make_code(cpro),
                self.pick(name, NAMES),
            )
            staged_code = (
                self.staged_code(cpro) if is_duplicate or self.faulty else str(cpro)
            )
            codauto = self.pick(autonomy_code, faults=[None, 9, 2**31])
            self.add(
                "staged_geography",
                codauto,
                autonomy_name,
                staged_code,
                self.pick(name, NAMES, LONG_NAMES),
            )

    def landed_population(self):
        extra_file_names = [
            self.pick("pobmun2011.csv", FILE_NAMES, YEARLESS_FILE_NAMES)
            for _ in range(12)
        ]
        for file_name in dict.fromkeys(
            ["pobmun2008.csv", "pobmun2009.csv", *extra_file_names]
        ):
            self.download(
                file_name,
                ["Title, 2008", *[""] * self.pick(6, faults=[6, 6, 7])],
                dirty=False,
            )
            self.download(file_name, [self.pick(header, NAMES) for header in "ABCDEFG"])
            for cpro, town_id in product(PROVINCES, range(1, 4)):
                names = self.pick(PROVINCES[cpro], NAMES), self.pick(
                    f"Town {town_id}", NAMES
                )
                fields = [
                    names[0],
                    self.count(town_id * 10),
                    names[1],
                    *map(self.count, ("1.200", 500, 700)),
                ]
                self.add(
                    "raw_population",
                    self.code(f"{cpro}.0"),
                    *fields,
                    file_name=file_name,
                )
                self.download(file_name, [self.code(cpro), *fields])

    def landed_sector(self):
        self.download("economic_sector_province.csv", "ABCD", dirty=False)
        for cpro, sector, quarter in product(
            PROVINCES, ["Farming", "Services"], range(1, 5)
        ):
            period = self.pick(
                f"2020T{quarter}", [None, "2020T5", "2020t1", f"{EM}2021T1", "2020"]
            )
            total = self.pick(str(self.rng.randint(1, 4)), MEASURES)
            fields = [self.label(cpro), self.pick(sector, [None], NAMES), period, total]
            self.add("raw_sector", *fields)
            self.download("economic_sector_province.csv", fields)

    def landed_deaths(self):
        self.download("death_causes_province.csv", "ABCDE", dirty=False)
        for cause, sex, year in product(
            ["001-099  All", "007  Fever"], ["Total", "Hombres"], [2019, 2020]
        ):
            for label in ["Nacional", *map(self.label, PROVINCES)]:
                period = self.pick(str(year), [None, f"{year}.0 ", f"{year} (p)"])
                total = self.pick(
                    str(self.rng.randint(1, 4)), MEASURES, ["3.000.000.000"]
                )
                fields = [
                    self.pick(cause, faults=CAUSES),
                    self.pick(sex, faults=NAMES),
                    label,
                    period,
                    total,
                ]
                self.add("raw_deaths", *fields)
                self.download("death_causes_province.csv", fields)

    def staged_population(self):
        for cpro, town_id in product(PROVINCES, [*range(1, 14), 1000]):
            first_year = self.rng.choice(YEARS) if town_id > 4 else YEARS[0]
            last_year = (
                min(first_year + self.rng.randint(0, 1), YEARS[-1])
                if town_id > 4
                else YEARS[-1]
            )
            for year in [*range(first_year, last_year + 1), first_year]:
                name = self.pick(f"Town {min(town_id, 5)}", NAMES, LONG_NAMES)
                geo_fields = (
                    self.staged_code(cpro),
                    self.pick("North", NAMES + LONG_NAMES),
                    self.pick(town_id, [None, -1]),
                )
                totals = (
                    self.staged_count(8, 12),
                    self.staged_count(4, 6),
                    self.staged_count(4, 6),
                )
                self.add(
                    "staged_population",
                    *geo_fields,
                    name,
                    *totals,
                    self.pick(year, [None]),
                )

    def staged_sector(self):
        for cpro, sector, year in product(
            PROVINCES, ["Farming", "Industry", "Building", "Services", "Total"], YEARS
        ):
            share = self.pick(self.rng.choice([24.5, 25.0, 25.5]), SHARES)
            label = self.pick(sector, [f"{sector}{WIDE}"], NAMES + LONG_NAMES)
            self.add(
                "staged_sector",
                self.staged_code(cpro),
                None,
                label,
                self.pick(year, [None]),
                share,
            )

    def staged_deaths(self):
        for cpro, sex, cause, year in product(
            PROVINCES, ["Total", "Mujeres"], ["001-099", *"abcd"], YEARS
        ):
            code = self.pick(cause, [f"\t{cause}"], [None, "b|c", *LONG_NAMES])
            key = self.pick(sex, [f"{sex} "], NAMES + LONG_NAMES), self.pick(
                year, [None]
            )
            values = (
                self.staged_count(1, 3),
                self.staged_code(cpro),
                None,
                code,
                self.pick("Fever", NAMES, LONG_NAMES),
            )
            self.add("staged_deaths", *key, *values)

    def updates(self, update_ids):
        for _ in range(40):
            kind = self.rng.choice(["year", "row", self.pick("row", [None, "Year"])])
            year = (
                self.pick(2025, faults=[2024])
                if kind == "year"
                else self.rng.choice([2024, 2025])
            )
            key = (
                self.pick(1, [None], [77]),
                self.pick(self.rng.randint(1, 4), [None]),
                self.pick(year, [None]),
            )
            totals = (
                self.staged_count(9, 10),
                self.staged_count(5, 6),
                self.staged_count(5, 6),
            )
            published_at = datetime(2025, 3, 29, 23, 30) + timedelta(
                hours=self.rng.randint(0, 3)
            )
            received_at = published_at + timedelta(
                hours=24, microseconds=self.rng.choice([-1, 0, 1])
            )
            row = (
                next(update_ids),
                self.country_id,
                kind,
                *key,
                *totals,
                self.pick(published_at, [None]),
                received_at,
            )
            self.datasets["population_updates"] += [row] * self.rng.choice([1, 1, 3])


def _generate_restaged_datasets(datasets, rng):
    """Add a second load: changed values and fewer rows for three countries, plus new valid and faulty countries."""
    regenerated = defaultdict(list)
    for country_id in (1, -2, 3):
        generator = _CountryDataGenerator(country_id, rng, regenerated)
        for generate in (
            generator.geography,
            generator.staged_population,
            generator.staged_sector,
            generator.staged_deaths,
        ):
            generate()
    for name in ("geography", "population", "sector", "deaths"):
        rows = [
            row for row in regenerated[f"staged_{name}"] if min(YEARS) not in row[2:]
        ]
        new_country_rows = [
            (100 + row[0], *row[1:]) for row in rows if (name, row[0]) != ("sector", -2)
        ]
        datasets[f"restaged_{name}"] = rows + new_country_rows


def generate_edge_case_datasets(seed=1):
    """Return shuffled rows for every dataset except the downloads, keyed by dataset name."""
    rng = random.Random(seed)
    datasets = defaultdict(list)
    update_ids = count()
    for country_id in COUNTRY_FAULT_PROFILES:
        generator = _CountryDataGenerator(country_id, rng, datasets)
        generator.geography()
        generator.landed_population()
        generator.landed_sector()
        generator.landed_deaths()
        generator.staged_population()
        generator.staged_sector()
        generator.staged_deaths()
        generator.updates(update_ids)

    stub_files = {
        "blank.csv": ["", ""],
        "pobmun2001.csv": ["title;;;;;;"],
        "pobmun2002.csv": ["a;b", "c;d", '1;"cut'],
    }
    stub_files |= {
        "pobmun2003.csv": ["a;b", '"x"y;1'],
        "quotes.csv": ['a"b;"c""";""', 'x";"";', '";"'],
    }
    for file_name, lines in stub_files.items():
        datasets["source_lines"] += [
            (6, file_name, line_no, line) for line_no, line in enumerate(lines)
        ]
    # Country 7 has only null values, and country 8 has only the sector dataset.
    for name, num_columns in {
        "geography": 4,
        "population": 8,
        "sector": 5,
        "deaths": 7,
    }.items():
        datasets[f"staged_{name}"].append((7, 1, *[None] * num_columns))
    for name, num_columns in {"geography": 4, "sector": 4, "deaths": 5}.items():
        datasets[f"raw_{name}"].append((7, 1, *[None] * num_columns))
    datasets["raw_population"].append((7, "other.csv", 1, *[None] * 7))
    datasets["raw_sector"].append((8, 1, "1 North", "Farming", "2020T1", ".."))
    datasets["staged_sector"].append((8, 1, "1", None, "Farming", 2020, 1.0))
    _generate_restaged_datasets(datasets, rng)
    for rows in datasets.values():
        rng.shuffle(rows)
    return datasets
