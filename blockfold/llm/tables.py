"""Reading document tables and staging intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockfold.session import run_dir

#: White space of the corpus rules is space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


class Stage:
    """One run's folder below the shared checkpoint folder; each ``save`` writes and rereads a table.

    Written tables cut lineage: after a lost executor only the work since the last table is redone. The
    shuffle files behind a table are of no use once it is written, so Spark drops them then.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = run_dir(spark, name)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.count:03d}"
        self.count += 1
        before = self.spark.conf.get(DROP_SHUFFLES)
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)
