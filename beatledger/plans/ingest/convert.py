"""Conversion of the published CSV and text files to Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatledger.functions.codes import split_code_line
from beatledger.operators.profiles import column_profile
from beatledger.scratch import new_scratch_path
from beatledger.session import run_concurrently
from beatledger.sources import folders
from beatledger.sources.schemas import COLUMN_TYPES
from beatledger.sources.sinks import write_table
from beatledger.sources.text_files import read_csv, read_lines

# Maps each table name to its source file, relative to the input directory.
Manifest = Mapping[str, str]

DEFAULT_MANIFEST = {
    "incidents_2010s": "incidents_2010s.csv",
    "incidents_2020s": "incidents_2020s.csv",
    "stations": "stations.csv",
    "zip_census": "zip_census.csv",
    "zip_income": "zip_income.csv",
    "mo_codes": "mo_codes.txt",
}


def _split_file_name(file_name: str) -> list[str]:
    return file_name.rsplit("/", 1)[-1].split(".")


def dataset_paths(
    spark: SparkSession, manifest: Manifest, output_dir: str
) -> dict[str, str]:
    """Return each table's output path, built from its source file name up to the first dot, plus ``.parquet``."""
    paths = {
        table: folders.output_path(
            spark, output_dir, f"{_split_file_name(file_name)[0]}.parquet"
        )
        for table, file_name in manifest.items()
    }
    if not paths or len(set(paths.values())) < len(paths):
        raise ValueError(
            "A manifest needs at least one file, and no two that are named alike."
        )
    return paths


def require_sources(spark: SparkSession, manifest: Manifest, input_dir: str) -> None:
    """Raise ``FileNotFoundError`` listing all missing source files, if there are any."""
    missing = [
        name
        for name in manifest.values()
        if not folders.exists(spark, f"{input_dir}/{name}")
    ]
    if missing:
        raise FileNotFoundError(
            f"{input_dir} lacks the source files: {', '.join(missing)}."
        )


def read_source(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read a source file based on its extension: CSV with a header (optionally compressed), or else codebook text."""
    if "csv" not in _split_file_name(path.lower())[1:]:
        code, description = split_code_line("line")
        return read_lines(spark, path, "line").select(
            code.alias("mo_code"), description.alias("description")
        )
    column_types = None if infer_types else COLUMN_TYPES
    return read_csv(
        spark, path, column_types, inferSchema=infer_types, multiLine=multi_line
    )


def convert_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest: Manifest = DEFAULT_MANIFEST,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Convert every file in the manifest to a Parquet dataset, and profile the written columns.

    Columns keep their source headers and use their declared types. ``infer_types`` uses schema inference instead,
    which costs an extra pass and turns the ZIP code ``00501`` into 501. ``multi_line`` allows line
    breaks in values, but limits parallelism to one task per file. Existing datasets are overwritten.
    """
    require_sources(spark, manifest, input_dir)
    paths = dataset_paths(spark, manifest, output_dir or new_scratch_path(spark))

    def convert_table(table: str) -> DataFrame:
        source = read_source(
            spark, f"{input_dir}/{manifest[table]}", infer_types, multi_line
        )
        profile = column_profile(write_table(source, paths[table]))
        return profile.select(
            lit(_split_file_name(manifest[table])[0]).alias("dataset"), "*"
        )

    profiles = run_concurrently(
        spark, *(partial(convert_table, table) for table in manifest)
    )
    return reduce(lambda acc, df: acc.union(df), profiles)
