"""Read and write tables in the session catalog, such as a Hive metastore."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import table_path


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class Database:
    """A catalog database. ``location`` is used only if the database has to be created."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location

    def table(self, table: str) -> DataFrame:
        """Read a table from this database."""
        return self.spark.table(_quote_identifier(self.name, table))

    def preview(self, table: str, max_rows: int = 100) -> DataFrame:
        """Return up to ``max_rows`` rows of the table for inspection after a load."""
        return self.table(table).limit(max_rows)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Save ``df`` as a managed table, overwriting any existing version."""
        self._create()
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        writer.saveAsTable(
            _quote_identifier(self.name, table), format="parquet", mode="overwrite"
        )

    def attach(self, table: str, data_dir: str) -> None:
        """Register an input file as an external table, without copying it."""
        self._create()
        qualified_name = _quote_identifier(self.name, table)
        self.spark.catalog.createTable(
            qualified_name, table_path(data_dir, table), source="parquet"
        )

    def _create(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}"
        if self.location:
            self.spark.sql(
                f"{statement} LOCATION :location", args={"location": self.location}
            )
        else:
            self.spark.sql(statement)
