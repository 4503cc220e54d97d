"""Publishing report datasets so readers never see half a report."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.sources import catalog
from chirpstream.sources.folders import delete_folder, make_folder


@dataclass
class ReportPublisher:
    """Writes the reports as one new version and repoints their catalog tables.

    All reports of a refresh are written by one job into one version folder,
    one subfolder per report; each report's table is then repointed at its
    subfolder.  Readers query the reports by name
    (``<prefix>_report_<name>``) and see either the previous or the new
    version, never a partial write.  Of the versions this publisher wrote
    itself, the newest two are kept (a reader may still be scanning the
    previous one) and older ones are removed.
    """

    root: str
    prefix: str = "posts"
    keep_versions: int = 2
    _written: list[str] = field(default_factory=list)

    def table_name(self, report: str) -> str:
        return f"{self.prefix}_report_{report}"

    def publish(self, spark: SparkSession, reports: dict[str, DataFrame]) -> None:
        version = catalog.version_path(self.root)
        stacked = reduce(
            DataFrame.unionByName,
            [df.withColumn("_report", F.lit(name)) for name, df in reports.items()],
        )
        # Reports are bounded (k rows, or k tags x minutes): one file each.
        stacked.repartition("_report").write.mode("errorifexists").partitionBy("_report").parquet(version)
        schema = next(iter(reports.values())).schema
        for name in reports:
            path = f"{version}/_report={name}"
            make_folder(spark, path)
            catalog.register_table(spark, self.table_name(name), path, schema=schema)
        self._written.append(version)
        while len(self._written) > self.keep_versions:
            delete_folder(spark, self._written.pop(0))

    def read(self, spark: SparkSession, report: str) -> DataFrame:
        return spark.table(self.table_name(report))

