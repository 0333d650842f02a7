"""Parsing of application log lines written with the log4j layout

    %d{yyyy-MM-dd HH:mm:ss,SSS}[%t] [%c] [%p] - %m%n

into typed fields, as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole line: time, then directly [thread], a space, [logger], a space, [level], " - ",
# and the message (anything, including brackets, " - ", CR or newlines; hence DOTALL).
LOG_LINE_PATTERN = (
    r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"
    r"\[([^\]]+)\] \[([^\]]+)\] \[([^\]]+)\] - (.*)$"
)

# Format of the time field, read as UTC, and its length in characters.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
LOG_TIME_LENGTH = 23


def parse_log_line(line: Column | str) -> Column:
    """Struct ``ts, thread, logger, level, message`` for a well-formed line, else null.

    A line parses only if it matches the layout exactly and its time is a real calendar time
    (the strict parser rejects 2024-02-30 or hour 24). The time is read as UTC regardless of
    the session time zone. Level keeps its case.

    The regular expression runs once, as the gate; the fields are then cut with plain string
    functions, which is safe because a matching line has the time in its first 23 characters
    and each bracketed field ends at its first ']'.
    """
    line = F.col(line) if isinstance(line, str) else line
    ts = F.try_to_timestamp(
        F.concat(F.substring(line, 1, LOG_TIME_LENGTH), F.lit("Z")),
        F.lit(LOG_TIME_FORMAT + "X"),
    )
    after_time = F.substr(line, F.lit(LOG_TIME_LENGTH + 2))  # skips the time and "["
    thread = F.substring_index(after_time, "]", 1)
    after_thread = F.substr(after_time, F.length(thread) + 4)  # skips "] ["
    logger = F.substring_index(after_thread, "]", 1)
    after_logger = F.substr(after_thread, F.length(logger) + 4)
    level = F.substring_index(after_logger, "]", 1)
    message = F.substr(after_logger, F.length(level) + 5)  # skips "] - "
    parsed = F.struct(
        ts.alias("ts"),
        thread.alias("thread"),
        logger.alias("logger"),
        level.alias("level"),
        message.alias("message"),
    )
    return F.when(line.rlike(LOG_LINE_PATTERN) & ts.isNotNull(), parsed)
