"""Jobs with a name, which continue where they ended when they are called again."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tidelog.fs import HadoopFS

_NAME = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_.\-]*$")


class NamedJob:
    """The state of the job ``name`` under ``folder``: a streaming checkpoint and the runs so far.

    ::

        <folder>/_jobs/<name>/checkpoint        what was read, kept by Spark
        <folder>/_jobs/<name>/runs/<n>.json     written when run n has ended
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        if not _NAME.match(name):
            raise ValueError(f"job name {name!r} must use letters, digits, '_', '.' or '-'")
        self.fs = HadoopFS(spark)
        self.name, self.root = name, f"{folder.rstrip('/')}/_jobs/{name}"
        self.checkpoint = f"{self.root}/checkpoint"

    def run(self) -> int:
        """The number of the present run. A run that failed is continued under its number."""
        ended = [int(n[:-5]) for n in self.fs.list_names(f"{self.root}/runs") if n.endswith(".json")]
        return max(ended, default=0) + 1

    def end(self, run: int, report: dict) -> None:
        self.fs.write_json(f"{self.root}/runs/{run:06d}.json", report)

    def report(self, run: int) -> dict:
        """What a run that has ended reported."""
        return self.fs.read_json(f"{self.root}/runs/{run:06d}.json")
