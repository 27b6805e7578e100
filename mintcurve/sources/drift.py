"""Read daily Parquet files with schema drift caused by per-file type inference.

Prices may be stored as integers on days with no fractional values, IDs may be doubles on days with
a missing ID, and an all-null column may have the null type.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from mintcurve.runtime import limit_listing_parallelism
from mintcurve.sources.files import Location
from mintcurve.sources.storage import DatePartitionedTable


class SchemaDriftTable(DatePartitionedTable):
    """A table that tolerates schema drift in files written by other tools.

    Columns are resolved by name and numeric types are converted by value. Files with the same
    column types are read in one scan and cast to the declared schema.
    """

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not (directories and self.dates()):
            return super()._scan([])
        with limit_listing_parallelism(self.spark):
            try:
                return self._conformed(directories, merge=True)
            except (Py4JJavaError, PySparkException) as error:
                if "UNABLE_TO_INFER_SCHEMA" in str(error):
                    return super()._scan([])
                if "CANNOT_MERGE_SCHEMAS" not in str(error):
                    raise
            return reduce(
                DataFrame.union, map(self._conformed, self._paths_by_types(directories))
            )

    def _conformed(self, paths: Sequence[str], merge: bool = False) -> DataFrame:
        df = self.spark.read.options(basePath=self.path, mergeSchema=merge).parquet(
            *paths
        )
        target_schema = StructType.fromDDL(self.schema)
        return df.select(
            *(
                _cast_or_null(df.schema, field).alias(field.name)
                for field in target_schema
            )
        )

    def _paths_by_types(self, directories: Sequence[str]) -> list[list[str]]:
        """Group paths by schema, reading only the Parquet footers on the executors.

        A directory with a uniform schema yields one path; a mixed one yields its individual files.
        """
        table_location = Location(self.spark, self.path)
        columns = self.columns
        file_system, root = table_location.for_tasks()

        def read_schema_signature(file_path: str) -> str:
            file_schema = pq.read_schema(f"{root}/{file_path}", filesystem=file_system)
            return str(
                sorted((f.name, str(f.type)) for f in file_schema if f.name in columns)
            )

        def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "types", pa.array(map(read_schema_signature, batch[0].to_pylist()))
                )

        listing_df = self.spark.read.load(
            list(directories), "binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.select(table_location.relative("path").alias("file"))
        directory = F.regexp_replace("file", "/[^/]*$", "")
        directory_window = Window.partitionBy(directory)
        has_uniform_schema = F.min("types").over(directory_window) == F.max(
            "types"
        ).over(directory_window)
        schema_groups = (
            files_df.mapInArrow(read_footers, "file string, types string")
            .withColumn(
                "path", F.when(has_uniform_schema, directory).otherwise(F.col("file"))
            )
            .groupBy("types")
            .agg(F.collect_set("path"))
        )
        return [
            [f"{self.path}/{path}" for path in paths]
            for _, paths in schema_groups.collect()
        ]


def _cast_or_null(source_schema: StructType, target_field: StructField) -> Column:
    """Cast a column to its target type. Missing columns and unrepresentable values become null."""
    if target_field.name not in source_schema.names:
        return F.lit(None).cast(target_field.dataType)
    value = F.col(target_field.name)
    is_fractional = isinstance(
        source_schema[target_field.name].dataType, FractionalType
    )
    if is_fractional and isinstance(target_field.dataType, IntegralType):
        value = F.when(value % 1 == 0, value)
    return value.try_cast(target_field.dataType)
