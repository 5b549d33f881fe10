"""SQL expression builders shared by the DuckDB queries."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
PROVINCE_LABEL_PATTERN = (
    rf"^([0-9]{{1,2}}){WHITESPACE_PATTERN}*[-–:]*{WHITESPACE_PATTERN}*(.+)$"
)
IS_POPULATION_FILE = "file_name GLOB 'pobmun*.csv*'"
FILE_YEAR = r"TRY_CAST(regexp_extract(regexp_extract(file_name, '^(.*)\.', 1), '[0-9]+') AS BIGINT)"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def label(text: str) -> str:
    return f"coalesce({strip(text)}, '')"


def remove_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[,()]', '', 'g')"


def remove_dots_and_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '\.|{WHITESPACE_PATTERN}', '', 'g')"


def _extract_match(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, '^{pattern}$', 1), '')"


def count(text: str) -> str:
    return (
        _extract_match(remove_dots_and_whitespace(text), "([+-]?[0-9]{1,18})")
        + "::BIGINT"
    )


def is_missing(text: str) -> str:
    return (
        f"({text} IS NULL OR {remove_dots_and_whitespace(text)} IN ('', 'nan', 'None'))"
    )


def is_unreadable(text: str) -> str:
    return f"({count(text)} IS NULL AND NOT {is_missing(text)})"


def parse_integer_measure(text: str) -> str:
    return (
        _extract_match(f"replace({strip(text)}, '.', '')", "([+-]?[0-9]{1,15})")
        + "::BIGINT"
    )


def parse_decimal_measure(text: str) -> str:
    number = _extract_match(
        f"replace({strip(text)}, '.', '')", "([+-]?[0-9]{1,15}(,[0-9]+)?)"
    )
    return f"replace({number}, ',', '.')::DOUBLE"


def integer(text: str) -> str:
    return _extract_match(strip(text), r"([+-]?[0-9]{1,18})(\.0+)?") + "::BIGINT"


def deflated(number: str) -> str:
    return f"IF({number} >= 10 AND {number} % 10 = 0, {number} // 10, {number})"


def normalize_province_code(number: str) -> str:
    return (
        f"printf('%02d', IF(abs({number}) >= 100, abs({number}) // 10, abs({number})))"
    )


def repair_municipality_number(number: str, year: str) -> str:
    return f"IF({year} IN (2009, 2016), ({number} - ({number} % 10 + 10) % 10) // 10, {number})"


def split_province_label(text: str) -> str:
    return f"""
        lpad(nullif(regexp_extract({text}, '{PROVINCE_LABEL_PATTERN}', 1), ''), 2, '0') AS cpro,
        nullif(regexp_extract({text}, '{PROVINCE_LABEL_PATTERN}', 2), '') AS cpro_name"""


def split_death_cause(text: str) -> str:
    separator = f"{WHITESPACE_PATTERN}{{2,}}"
    return f"""
        regexp_replace({strip(text)}, '(?s){separator}.*', '') AS death_cause_code,
        nullif(regexp_extract({strip(text)}, '(?s){separator}(.*)', 1), '') AS death_cause_name"""


def extract_quarter_part(text: str, group_index: int) -> str:
    return f"nullif(regexp_extract({strip(text)}, '^([0-9]{{4}})T([1-4])$', {group_index}), '')::BIGINT"


def infer_value_kind(text: str) -> str:
    return f"""
        CASE WHEN {label(text)} IN ('', 'nan', 'None') THEN 'missing'
             WHEN regexp_full_match({strip(text)}, '[+-]?[0-9]{{1,18}}') THEN 'integer'
             WHEN regexp_full_match({strip(text)}, '[+-]?[0-9]{{1,18}}[.][0-9]+') THEN 'decimal' ELSE 'text' END"""


def inferred_type(kind: str) -> str:
    return f"""
        CASE WHEN bool_and({kind} = 'integer') THEN 'bigint' WHEN bool_and({kind} <> 'text') THEN 'double'
             ELSE 'string' END"""


def union_all(*statements: str) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
