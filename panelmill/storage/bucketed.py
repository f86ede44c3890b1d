"""Bucketed Parquet tables, shuffled once on write so that joins and aggregations on the bucket key need no shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelmill.functions.expressions import column, quoted, string_literal_sql
from panelmill.storage.folders import Folder
from panelmill.storage.versions import VersionLog

_PARTITION_COLUMN = "in_year"


class BucketedTable(VersionLog):
    """A table partitioned by ``year``, and bucketed and sorted by a key.

    Tables with the same number of buckets join on their keys bucket by bucket. Each bucket is read by one task, so
    choose a key with few rows per value, such as the country in a panel.
    """

    def write(
        self,
        df: DataFrame,
        key: str,
        n_buckets: int,
        basis: object = None,
        **metadata: object,
    ) -> None:
        """Replace the whole table. Each task writes one bucket, so a partition has at most one file per bucket."""
        name = self.new_data_name()
        folder = Folder(self.spark, self.data_path(name))
        repartitioned = df.withColumn(_PARTITION_COLUMN, column("year")).repartition(
            n_buckets, column(key)
        )
        with self._catalog_entry() as table:
            writer = (
                repartitioned.write.partitionBy(_PARTITION_COLUMN)
                .bucketBy(n_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(table, "parquet", path=folder.qualified())
        years = sorted(
            int(entry.partition("=")[2])
            for entry in folder.names()
            if entry.startswith(_PARTITION_COLUMN)
        )
        self.publish(
            [name],
            basis,
            schema=df.schema.jsonValue(),
            key=key,
            n_buckets=n_buckets,
            years=years,
            **metadata,
        )

    def years(self) -> list[int]:
        return self.required()["years"]

    def read(self, year: int | None = None) -> DataFrame:
        """Read the table. With `year`, only that partition is listed and read. A filter on the key prunes buckets."""
        manifest = self.required()
        if year is not None and year not in manifest["years"]:
            return self.read().limit(0)
        path = self.data_path(manifest["data"][0]) + (
            "" if year is None else f"/{_PARTITION_COLUMN}={year}"
        )
        schema_ddl = StructType.fromJson(manifest["schema"]).toNullable().toDDL()
        key = quoted(manifest["key"])
        with self._catalog_entry() as table:
            self.spark.sql(
                f"""CREATE TABLE {table} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup 'true')
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {manifest["n_buckets"]} BUCKETS
                LOCATION {string_literal_sql(Folder(self.spark, path).qualified())}"""
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it leaves the files in place.
        """
        table = f"panelmill_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
