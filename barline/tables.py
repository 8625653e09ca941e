"""Reading the stored tables of a folder with their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored Parquet table of ``root``, read with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def tables_version(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """A short mark of the present files of some tables; it changes whenever a file is added, removed or rewritten."""
    mark = hashlib.sha1()
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        mark.update(repr(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)).encode("utf-8"))
    return mark.hexdigest()[:12]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller itself wrote and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = 16) -> DataFrame:
    """Write ``df`` to ``path`` in sorted buckets of ``key`` and read it back as such.

    Tables with the same number of buckets join on their keys without a shuffle.
    Spark knows the buckets through the session's catalog, where the table is named
    after its path.
    """
    name = "barline_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    (df.repartition(buckets, key).write.mode("overwrite").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)
