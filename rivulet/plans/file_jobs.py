"""Jobs over the landed text files themselves (table ``stream_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import files, search
from rivulet.operators.archive import LineArchive
from rivulet.plans.word_jobs import LINE_TOKENS
from rivulet.sources.tables import read_table
from rivulet.streaming.checkpoints import new_run_folder


def file_arrival_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing time, lines, repeated rows and lateness per landed file."""
    return files.file_summary(read_table(spark, base_dir, "stream_lines"))


FILE_ARRIVAL_SUMMARY_SQL = """
SELECT file_name, min(arrived_at) AS arrived_at,
       CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated,
       coalesce(CAST(to_timestamp(epoch(min(arrived_at))) AT TIME ZONE 'UTC' AS DATE)
                > TRY_CAST(CASE WHEN regexp_matches(split_part(file_name, '/', 2),
                                                   '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                THEN split_part(file_name, '/', 2) END AS DATE), false) AS late
FROM stream_lines GROUP BY file_name
"""


def duplicate_file_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose content repeats an earlier file: ``file_name, original``."""
    return files.duplicate_files(read_table(spark, base_dir, "stream_lines"))


DUPLICATE_FILE_DETECTION_SQL = """
WITH pairs AS (SELECT DISTINCT file_name, line_no, line FROM stream_lines),
landed AS (SELECT file_name, min(arrived_at) AS arrived_at FROM stream_lines GROUP BY file_name),
contents AS (
  SELECT file_name, list(struct_pack(n := line_no, l := line) ORDER BY line_no, line) AS content
  FROM pairs GROUP BY file_name
),
ranked AS (
  SELECT c.file_name,
         row_number() OVER (PARTITION BY c.content ORDER BY l.arrived_at, c.file_name) AS rank,
         first_value(c.file_name) OVER (PARTITION BY c.content
                                        ORDER BY l.arrived_at, c.file_name) AS original
  FROM contents c JOIN landed l USING (file_name)
)
SELECT file_name, original FROM ranked WHERE rank > 1
"""


def line_archive(spark: SparkSession, base_dir: str, archive: str | None = None) -> DataFrame:
    """All landed lines archived by day of arrival, no file and no content twice.

    Pass the folder of an existing ``archive`` to add what it lacks.
    """
    store = LineArchive(archive or new_run_folder(spark, "line_archive"))
    store.add(read_table(spark, base_dir, "stream_lines"))
    return store.read(spark)


LINE_ARCHIVE_SQL = f"""
WITH copies AS ({DUPLICATE_FILE_DETECTION_SQL})
SELECT CAST(to_timestamp(epoch(min(arrived_at) OVER (PARTITION BY file_name))) AT TIME ZONE 'UTC' AS DATE) AS day,
       file_name, line_no, line
FROM stream_lines WHERE file_name NOT IN (SELECT file_name FROM copies)
QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
"""


def file_search_index(spark: SparkSession, base_dir: str, index: str | None = None) -> DataFrame:
    """Which files hold each word, how often, where first, and how much it marks them.

    The index is stored in the folder ``index``, where ``operators.search.look_up`` finds a word.
    """
    path = index or new_run_folder(spark, "file_search_index")
    search.write_index(search.word_postings(read_table(spark, base_dir, "stream_lines")), path)
    return search.read_index(spark, path)


FILE_SEARCH_INDEX_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM stream_lines),
words AS (SELECT file_name, line_no, unnest({LINE_TOKENS}) AS word FROM lines),
postings AS (
  SELECT word, file_name, count(*) AS counts, min(line_no) AS first_line FROM words WHERE word <> '' GROUP BY ALL
)
SELECT word, file_name, CAST(counts AS BIGINT) AS counts, first_line,
       counts * ln((SELECT count(DISTINCT file_name) FROM stream_lines) / count(*) OVER (PARTITION BY word)) AS score
FROM postings
"""
