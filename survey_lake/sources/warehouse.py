"""Warehouse sinks for published tables. Each environment has its own schema, ``<name>_<environment>``.

Data is loaded into a staging location and then swapped in, so clients never see a partial load.
"""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from survey_lake.sources.files import list_names, qualify_path


class Warehouse(Protocol):
    """Interface for publishing tables to a SQL warehouse."""

    def replace(self, environment: str, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``. If the load fails, the table is left unchanged."""

    def read(self, spark: SparkSession, environment: str, table: str) -> DataFrame:
        """Read a published table as SQL clients see it."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """External Parquet tables in the session's catalog, with their files under ``location``."""

    location: str
    name: str = "surveys"

    def replace(self, environment: str, table: str, df: DataFrame) -> None:
        """Write ``df`` to the inactive one of the table's two directories, then point the catalog to it.

        Files used by running queries remain until the next load. The swap is a single catalog call that
        preserves the table's grants; the table is dropped and recreated only if its columns change.
        """
        spark = df.sparkSession
        schema = f"{self.name}_{environment}"
        schema_path = unquote(qualify_path(spark, f"{self.location}/{schema}"))
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :home",
            {"schema": schema, "home": schema_path},
        )
        inactive_path = self._spare_folder(spark, schema, table)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(inactive_path, "overwrite")
        self._switch(spark, schema, table, df.schema)

    def revert(
        self, spark: SparkSession, environment: str, tables: Sequence[str]
    ) -> None:
        """Roll tables back to their previous load without copying data. Reverting again undoes the rollback.

        A table's next load overwrites the previous load's directory, even if it fails. If any table has no
        previous load, none are rolled back.
        """
        schema = f"{self.name}_{environment}"
        inactive_paths = {
            table: self._spare_folder(spark, schema, table) for table in tables
        }
        if tables_without_backup := [
            table
            for table, path in inactive_paths.items()
            if not list_names(spark, path, "_SUCCESS")
        ]:
            raise FileNotFoundError(
                f"{schema}.{tables_without_backup[0]} has no earlier load to go back to"
            )
        for table, path in inactive_paths.items():
            self._switch(spark, schema, table, spark.read.parquet(path).schema)

    def read(self, spark: SparkSession, environment: str, table: str) -> DataFrame:
        """Read a published table as SQL clients see it."""
        return spark.table(f"{self.name}_{environment}.{table}")

    def _spare_folder(self, spark: SparkSession, schema: str, table: str) -> str:
        suffix = (
            "b"
            if self._live_folder(spark, f"{schema}.{table}") == f"{table}-a"
            else "a"
        )
        return unquote(
            qualify_path(spark, f"{self.location}/{schema}/{table}-{suffix}")
        )

    def _switch(
        self, spark: SparkSession, schema: str, table: str, table_schema: StructType
    ) -> None:
        qualified_name = f"{schema}.{table}"
        inactive_path = self._spare_folder(spark, schema, table)
        has_expected_location = self._live_folder(spark, qualified_name) in (
            f"{table}-a",
            f"{table}-b",
        )
        if (
            has_expected_location
            and spark.table(qualified_name).schema.simpleString()
            == table_schema.simpleString()
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :spare",
                {"name": qualified_name, "spare": inactive_path},
            )
        else:
            spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": qualified_name}
            )
            spark.catalog.createTable(
                qualified_name, inactive_path, "parquet", table_schema.toNullable()
            )

    @staticmethod
    def _live_folder(spark: SparkSession, qualified_name: str) -> str | None:
        if not spark.catalog.tableExists(qualified_name):
            return None
        metadata_rows = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": qualified_name}
        ).collect()
        return (
            {row.col_name: row.data_type for row in metadata_rows}
            .get("Location", "")
            .rpartition("/")[2]
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in a JDBC database, whose schemas must already exist. ``options`` are Spark JDBC source options."""

    url: str = field(repr=False)
    name: str = "surveys"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, environment: str, table: str, df: DataFrame) -> None:
        """Load ``df`` into ``<table>_staging``, then replace the target's rows in one transaction, preserving grants."""
        target_table = f"{self.name}_{environment}.{table}"
        options = {"batchsize": "10000", **self.options}
        df.write.jdbc(self.url, f"{target_table}_staging", "overwrite", options)
        df.limit(0).write.jdbc(self.url, target_table, "ignore", options)
        with closing(self._connect(df.sparkSession)) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                statement.executeUpdate(f"DELETE FROM {target_table}")
                statement.executeUpdate(
                    f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {target_table}_staging"
                )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def read(self, spark: SparkSession, environment: str, table: str) -> DataFrame:
        """Read a published table as SQL clients see it."""
        return spark.read.jdbc(
            self.url,
            f"{self.name}_{environment}.{table}",
            properties=dict(self.options),
        )

    def _connect(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
