"""Header CSV at the edges: declared-schema reads and overwriting writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV file or folder.  With ``schema`` nothing is inferred;
    without one, types are inferred (an extra pass over the data)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV into ``path``, replacing whatever the folder held.

    NULL is written as an empty field and empty text as ``""``, so the two stay
    apart when read back.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def round_trip_csv(spark: SparkSession, df: DataFrame, path: str,
                   schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV and return the files read back with the declared types."""
    write_csv(df, path)
    fields = {f.name: f for f in schema.fields}
    declared = T.StructType([fields[c] for c in df.columns])
    return read_csv(spark, path, declared)
