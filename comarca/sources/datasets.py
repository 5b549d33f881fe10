"""Schemas and readers for the input datasets, stored as NAME.parquet in a single directory."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from comarca.sources import filesystem

COUNTRY_COL = "country_id"
FILE_KEY = (COUNTRY_COL, "file_name")
DATASETS = ("population", "geography", "sector", "deaths")

# The fields of each raw dataset, in file order. All are read as strings.
RAW_FIELDS = {
    "population": ("cpro", "provincia", "cmun", "nombre", "pob", "hombres", "mujeres"),
    "geography": ("codauto", "codauto_name", "cpro", "cpro_name"),
    "sector": ("provincias", "sector_economico", "periodo", "total"),
    "deaths": ("causa_de_muerte", "sexo", "provincias", "periodo", "total"),
}


def raw_fields_ddl(dataset: str) -> str:
    """Return the fields of a raw dataset as a DDL schema fragment."""
    return ", ".join(f"{name} string" for name in RAW_FIELDS[dataset])


SCHEMAS = {
    "source_lines": "country_id long, file_name string, line_no long, line_text string",
    "raw_population": f"country_id long, file_name string, line_no long, {raw_fields_ddl('population')}",
    "raw_geography": f"country_id long, line_no long, {raw_fields_ddl('geography')}",
    "raw_sector": f"country_id long, line_no long, {raw_fields_ddl('sector')}",
    "raw_deaths": f"country_id long, line_no long, {raw_fields_ddl('deaths')}",
    "staged_population": """
        country_id long, line_no long, cpro string, cpro_name string, mun_number long, mun_name string,
        population long, male long, female long, ref_year long""",
    "staged_geography": """
        country_id long, line_no long, codauto long, codauto_name string, cpro string, cpro_name string""",
    "staged_sector": """
        country_id long, line_no long, cpro string, cpro_name string, economic_sector string,
        ref_year long, total double""",
    "staged_deaths": """
        country_id long, line_no long, sex string, ref_year long, total long, cpro string, cpro_name string,
        death_cause_code string, death_cause_name string""",
    "population_updates": """
        update_id long, country_id long, update_kind string, cpro long, mun_number long, ref_year long,
        population_total long, male_total long, female_total long,
        published_at timestamp_ntz, received_at timestamp_ntz""",
    "downloads": "country_id long, file_name string, content binary",
}
# A second, manually edited delivery of the staged datasets.
SCHEMAS |= {f"restaged_{dataset}": SCHEMAS[f"staged_{dataset}"] for dataset in DATASETS}

Tables = Mapping[str, DataFrame]


class LazyTables(dict[str, DataFrame]):
    """A dict of DataFrames created on first access, so that a job loads only the inputs it needs."""

    def __init__(self, factory: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._make = factory

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._make(name))


def _dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_dataset_path(data_dir, name))


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> Tables:
    """Return the datasets of the 'raw', 'staged' or 'restaged' layer, each loaded on first access."""
    return LazyTables(
        lambda dataset: read_dataset(spark, data_dir, f"{layer}_{dataset}")
    )


def require_layer(spark: SparkSession, data_dir: str, layer: str) -> Tables:
    """Read all four datasets of a layer. Fails fast if one is missing, before the job writes anything."""
    filesystem.require_paths(
        spark, *(_dataset_path(data_dir, f"{layer}_{dataset}") for dataset in DATASETS)
    )
    return {
        dataset: read_dataset(spark, data_dir, f"{layer}_{dataset}")
        for dataset in DATASETS
    }
