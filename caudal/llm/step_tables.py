"""Tables that a job writes between its steps and can remove once its result is written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caudal.config import materialize, run_dir


class StepTables:
    """The tables of one run, in a fresh folder of its own."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = run_dir(spark, job)

    def write(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` and return a scan of it; a step may write several tables."""
        return materialize(df, f"{self._folder}/{step}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete this run's tables. Nothing may read them any more, so write what is still needed elsewhere first."""
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
