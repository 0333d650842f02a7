"""An archive of landed text files by day of arrival, which holds no file and no content twice.

Beside the lines, the archive keeps each file's content fingerprint, so a later run meets the
fingerprints of everything archived, and the lines only of files that look alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import utc_date
from rivulet.operators.files import CONTENT, content_fingerprints, distinct_lines, duplicate_files
from rivulet.streaming.sinks import IdempotentTableSink

ARCHIVED_LINE = "file_name STRING, line_no INT, line STRING, day DATE"
_FILE = "file_name STRING, day DATE, n_pairs BIGINT, h1 BIGINT, h2 BIGINT"


class LineArchive:
    """The archive under ``path``: tables ``lines`` (by ``day``) and ``files``."""

    def __init__(self, path: str):
        self.path = path

    def _tables(self, run: str = "") -> tuple[IdempotentTableSink, IdempotentTableSink]:
        lines = IdempotentTableSink(f"{self.path}/lines", run, partition_by=["day"])
        return lines, IdempotentTableSink(f"{self.path}/files", run)

    def read(self, spark: SparkSession) -> DataFrame:
        """``day, file_name, line_no, line`` of all archived files."""
        lines, files = self._tables()
        finished = files.read(spark, _FILE).select("query_id").distinct()
        rows = lines.read(spark, ARCHIVED_LINE).join(finished, "query_id", "left_semi")
        return rows.select("day", "file_name", "line_no", "line")

    def add(self, lines: DataFrame) -> None:
        """Archive the files in ``lines`` (``file_name, arrived_at, line_no, line``) that are new.

        A file is new if neither its name nor its content is archived; of new files with equal
        content the first to arrive is taken, then the smaller name. The files are listed after
        their lines are written, so lines of a run that broke off are not part of the archive.
        """
        spark = lines.sparkSession
        archive, files = self._tables(uuid.uuid4().hex)
        known = files.read(spark, _FILE).drop("query_id", "batch_id")
        fresh = lines.join(known, "file_name", "left_anti")
        prints = content_fingerprints(fresh).persist()
        try:
            # Archived files that look like a new one stand before it, so that it counts as their copy.
            alike = known.join(prints.select(*CONTENT).distinct(), CONTENT, "left_semi").select("file_name", "day")
            earlier = self.read(spark).join(alike, ["file_name", "day"], "left_semi").select(
                "file_name", F.timestamp_micros(F.lit(0)).alias("arrived_at"), "line_no", "line"
            )
            columns = ["file_name", "arrived_at", "line_no", "line"]
            copies = duplicate_files(fresh.select(*columns).unionByName(earlier)).select("file_name")
            days = fresh.groupBy("file_name").agg(utc_date(F.min("arrived_at")).alias("day"))
            taken = days.join(copies, "file_name", "left_anti").join(prints, "file_name").persist()
            try:
                archived = distinct_lines(fresh).select("file_name", "line_no", "line").join(taken.select("file_name", "day"), "file_name")
                archive.write(archived, 0)
                files.write(taken, 0)
            finally:
                taken.unpersist()
        finally:
            prints.unpersist()
