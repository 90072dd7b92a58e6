"""Writers for Parquet tables and human-readable CSV and text reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatledger.functions import ColumnOrName
from beatledger.functions.tuples import format_row_as_tuple
from beatledger.scratch import materialize
from beatledger.sources import folders
from beatledger.sources.text_files import CSV_DIALECT


def _save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} already exists.")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, *, replace: bool = False, **options) -> None:
    """Write one CSV file per partition, each with a header. ``options`` are passed to Spark's writer."""
    df.write.options(**{**CSV_DIALECT, "header": True, **options}).csv(
        path, mode=_save_mode(replace)
    )


def write_tuples(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write text files with each row formatted as a tuple, e.g. ``('00501', 24000.0)``."""
    df.select(format_row_as_tuple(df.schema)).write.mode(_save_mode(replace)).text(path)


class Report:
    """Writer for a single report run, with output in ``<output_dir>/<name>_<run_id>``.

    ``run_id`` defaults to the Spark application ID. An existing directory is an error unless ``replace``
    is set. The ``write`` methods materialize the rows once and return them in report order. With ``single_file``
    one task writes all rows; otherwise files are written in parallel and preserve the sort when read in filename order.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        run_id: str | None,
        replace: bool = False,
        single_file: bool = True,
    ):
        self.path = self.folder(spark, name, output_dir, run_id)
        self.replace = replace
        self.single_file = single_file
        if not replace:
            require_absent(spark, self.path)

    @staticmethod
    def folder(
        spark: SparkSession, name: str, output_dir: str | None, run_id: str | None
    ) -> str:
        """Return the output directory for a report run."""
        run_id = spark.sparkContext.applicationId if run_id is None else run_id
        return folders.output_path(spark, output_dir, f"{name}_{run_id}")

    def write_csv(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        headers: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write the report as CSV. ``headers`` defaults to the column names."""
        output_df = self._arrange(df, order_by)
        write_csv(
            output_df.toDF(*(headers or df.columns)), self.path, replace=self.replace
        )
        return output_df

    def write_text(
        self, df: DataFrame, order_by: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Write the report as one tuple per line."""
        output_df = self._arrange(df, order_by)
        write_tuples(output_df, self.path, replace=self.replace)
        return output_df

    def _arrange(self, df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        # Materialize first so coalesce(1) does not collapse the upstream computation into one task.
        df = materialize(df.orderBy(*order_by, *df.columns) if order_by else df)
        if not self.single_file:
            return df
        # Sort again: on a cluster, coalesce merges partitions by locality and does not preserve their order.
        return (
            df.coalesce(1).sortWithinPartitions(*order_by)
            if order_by
            else df.coalesce(1)
        )
