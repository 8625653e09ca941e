"""Tables written between the steps of a job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barline.session import checkpoint_root, ship_package


class Steps:
    """Writes the intermediate tables of one job and removes those no longer needed.

    A written table cuts the lineage, so a lost executor costs only the step
    that was running.  Every job has a folder of its own below the cluster's
    checkpoint folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this job wrote and has finished with."""
        jvm = self.spark._jvm
        for name in names:
            if name in self.made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.made.discard(name)
