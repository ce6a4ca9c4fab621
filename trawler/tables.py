"""The input tables of a link-harvesting workload, read from one folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from trawler.session import read_table

TABLE_NAMES = ("link_files", "link_lines", "responses", "run_progress", "done_logs", "extract_rules", "pages",
               "request_log")


@dataclass
class LinkTables:
    """Lazily read Parquet tables ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
