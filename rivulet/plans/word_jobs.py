"""Word-count jobs over landed text lines (table ``stream_lines``) and the other text sources.

Each job is a function of ``(spark, base_dir)`` returning a DataFrame; the ``*_SQL``
constants state the same results in DuckDB SQL over the tables (registered as views under
their names) and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import window_start
from rivulet.operators import flume, kafka, words
from rivulet.operators.files import distinct_lines
from rivulet.sources.tables import read_table
from rivulet.streaming.checkpoints import new_run_folder

# Topic carrying text lines.
WORD_TOPIC = "word-lines"

# DuckDB: the tokens of a line, split like Java's split(" "), and those of stream_lines.
LINE_TOKENS = """CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END"""
TOKENS_CTE = f"""
tokens AS (SELECT arrived_at, unnest({LINE_TOKENS}) AS word FROM stream_lines)"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stream_lines")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of the landed lines counted as one batch: ``word, counts``."""
    return words.word_counts(_lines(spark, base_dir).select("line"))


WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS counts FROM tokens GROUP BY word
"""


def word_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that follow each other in the landed lines, with how much more often than chance."""
    return words.word_pairs(_lines(spark, base_dir))


WORD_PAIRS_SQL = f"""
WITH lines AS (SELECT {LINE_TOKENS} AS words FROM stream_lines),
pairs AS (
  SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
  FROM lines WHERE len(words) > 1
),
counted AS (
  SELECT first_word, second_word, count(*) AS counts
  FROM pairs WHERE first_word <> '' AND second_word <> '' GROUP BY ALL
)
SELECT first_word, second_word, CAST(counts AS BIGINT),
       CAST(counts AS DOUBLE) * (SELECT sum(counts) FROM counted)
       / (CAST(sum(counts) OVER (PARTITION BY first_word) AS DOUBLE)
          * CAST(sum(counts) OVER (PARTITION BY second_word) AS DOUBLE))
FROM counted
"""


# DuckDB: word counts per epoch-aligned arrival window of 10 and 30 seconds.
SOCKET_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS batch_start, word,
       CAST(count(*) AS BIGINT) AS counts
FROM tokens GROUP BY ALL
"""
BATCH_SQL_WORD_COUNT_SQL = SOCKET_WORD_COUNT_SQL.replace("10000000) * 10", "30000000) * 30")


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token: ``file_name, line_no, pos, token``."""
    return words.tokens_with_position(
        _lines(spark, base_dir), keep=["file_name", "line_no"]
    )


TOKENIZE_LINES_SQL = """
WITH toks AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM stream_lines
)
SELECT file_name, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
       unnest(tokens) AS token
FROM toks
"""


def batch_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent words of each 10-second arrival batch, ranked."""
    counts = words.batch_word_counts(_lines(spark, base_dir), 10)
    return words.top_words(counts, "batch_start", 10)


BATCH_PREVIEW_SQL = f"""
WITH {TOKENS_CTE},
counted AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS batch_start, word,
         CAST(count(*) AS BIGINT) AS counts
  FROM tokens GROUP BY ALL
),
ranked AS (
  SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start
                            ORDER BY counts DESC, word COLLATE "binary" ASC) AS INTEGER) AS rank,
         word, counts
  FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_words_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent words per hour of arrival: ``hour_start, rank, word, counts``."""
    counts = words.batch_word_counts(_lines(spark, base_dir), 3600, batch_col="hour_start")
    return words.top_words(counts, "hour_start", 10)


TOP_WORDS_PER_HOUR_SQL = BATCH_PREVIEW_SQL.replace("10000000) * 10", "3600000000) * 3600").replace(
    "batch_start", "hour_start"
)


def running_word_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-second batch, the words that occur in it with their running totals so far."""
    counts = words.batch_word_counts(_lines(spark, base_dir), 5)
    return words.running_totals(counts)


RUNNING_WORD_CHANGES_SQL = f"""
WITH {TOKENS_CTE},
counted AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS batch_start, word,
         count(*) AS counts
  FROM tokens GROUP BY ALL
)
SELECT batch_start, word,
       CAST(sum(counts) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS counts
FROM counted
"""


def new_words_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word once, in the 5-second batch where it first occurs, with its count there."""
    counts = words.batch_word_counts(_lines(spark, base_dir), 5)
    return words.first_occurrences(counts)


NEW_WORDS_PER_BATCH_SQL = f"""
WITH {TOKENS_CTE},
counted AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS batch_start, word,
         CAST(count(*) AS BIGINT) AS counts
  FROM tokens GROUP BY ALL
)
SELECT batch_start, word, counts FROM counted
QUALIFY row_number() OVER (PARTITION BY word ORDER BY batch_start) = 1
"""


def merged_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored word totals upserted with the landed lines' counts: ``word, counts, updated_at``."""
    totals = read_table(spark, base_dir, "word_totals")
    counts = words.word_counts(_lines(spark, base_dir).select("line"))
    return words.merge_totals(totals, counts)


def word_totals_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the landed lines' word counts into the totals table: ``word, counts``.

    Existing words are updated, new words inserted, and changed rows get a new
    ``updated_at``. The result is written as a new version of the table in a fresh folder
    under the checkpoint root (a table cannot be overwritten while it is being read).
    """
    folder = f"{new_run_folder(spark, 'word_totals')}/word_totals"
    merged_word_totals(spark, base_dir).write.parquet(folder)
    return spark.read.parquet(folder).select("word", "counts")


def word_count_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source, word, counts`` for landed lines, Flume event bodies and the Kafka text topic.

    One union and one aggregation keyed by (source, word); the per-source sums add up to
    ``all_sources_word_count``.
    """
    landed = _lines(spark, base_dir).select(F.lit("landed").alias("source"), "line")
    events = read_table(spark, base_dir, "flume_events").select(
        F.lit("flume").alias("source"), flume.event_line().alias("line")
    )
    topic = kafka.record_values(
        kafka.of_topics(read_table(spark, base_dir, "kafka_records"), [WORD_TOPIC])
    ).select(F.lit("kafka").alias("source"), "line")
    lines = landed.unionByName(events).unionByName(topic)
    return words.count_words(words.tokens(lines, keep=["source"]), by=["source"])


WORD_TOTALS_MERGE_SQL = f"""
WITH {TOKENS_CTE},
counted AS (SELECT word, count(*) AS counts FROM tokens GROUP BY word)
SELECT coalesce(t.word, c.word) AS word,
       CAST(coalesce(t.counts, 0) + coalesce(c.counts, 0) AS BIGINT) AS counts
FROM word_totals t FULL OUTER JOIN counted c ON t.word = c.word
"""


def directory_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-second batch of landed files, word counts; each (file, line) read once."""
    lines = distinct_lines(_lines(spark, base_dir))
    return words.batch_word_counts(lines, 5)


DIRECTORY_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) arrived_at, line FROM stream_lines
),
tokens AS (
  SELECT arrived_at,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines
)
SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS batch_start, word,
       CAST(count(*) AS BIGINT) AS counts
FROM tokens GROUP BY ALL
"""


def all_sources_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over landed lines, Flume event bodies and the Kafka text topic together.

    The three line streams are unioned before tokenising, so one aggregation (one shuffle)
    counts them all.
    """
    landed = _lines(spark, base_dir).select("line")
    events = read_table(spark, base_dir, "flume_events").select(flume.event_line().alias("line"))
    topic = kafka.record_values(
        kafka.of_topics(read_table(spark, base_dir, "kafka_records"), [WORD_TOPIC])
    ).select("line")
    return words.word_counts(landed.unionByName(events).unionByName(topic))


def approx_distinct_words_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words per hour of arrival, estimated with HyperLogLog++ (about 1 % error)."""
    toks = words.tokens(
        _lines(spark, base_dir).select(window_start("arrived_at", 3600).alias("hour_start"), "line"),
        keep=["hour_start"],
    )
    return toks.groupBy("hour_start").agg(F.approx_count_distinct("word", 0.01).alias("words"))


# Heavy hitters: every word with at least 0.5 % of all tokens is reported and none below
# 0.4 %; the report threshold sits between, leaving room for the sketch's error.
HEAVY_HITTER_REPORT_SHARE = 0.0045


def approx_heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words holding at least 0.5 % of all tokens, with estimated counts, in bounded memory.

    Built on mergeable frequent-items sketches (``words.heavy_hitters``): the shuffle carries
    one fixed-size sketch per map task instead of the vocabulary.
    """
    toks = words.tokens(_lines(spark, base_dir).select("line"))
    return words.heavy_hitters(toks, HEAVY_HITTER_REPORT_SHARE)


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of each hour that rose most above their average over the day before."""
    hourly = words.batch_word_counts(_lines(spark, base_dir), 3600, batch_col="hour_start")
    return words.trending_words(hourly)


TRENDING_WORDS_SQL = f"""
WITH {TOKENS_CTE},
hourly AS (
  SELECT CAST(epoch_us(arrived_at) // 3600000000 AS BIGINT) AS hour, word, count(*) AS counts FROM tokens GROUP BY ALL
),
compared AS (
  SELECT n.hour, n.word, n.counts, coalesce(sum(b.counts), 0) AS day_before
  FROM hourly n LEFT JOIN hourly b ON b.word = n.word AND b.hour BETWEEN n.hour - 24 AND n.hour - 1
  WHERE n.hour >= (SELECT min(epoch_us(arrived_at) // 3600000000) + 24 FROM stream_lines)
  GROUP BY ALL
)
SELECT to_timestamp(hour * 3600) AS hour_start,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY 24 * counts - day_before DESC, word) AS INT) AS rank,
       word, CAST(counts AS BIGINT) AS counts, CAST(day_before AS BIGINT) AS day_before,
       (24 * counts - day_before) / 24.0 AS rise
FROM compared WHERE 24 * counts > day_before QUALIFY rank <= 10
"""
