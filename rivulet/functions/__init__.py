"""Native column expressions shared by the jobs."""

from rivulet.functions.logs import LOG_LINE_PATTERN, parse_log_line
from rivulet.functions.text import (
    JAVA_TRIM_CHARS,
    decode_utf8,
    field_at,
    java_trim,
    split_tokens,
    utc_date,
    window_start,
)

__all__ = [
    "JAVA_TRIM_CHARS",
    "LOG_LINE_PATTERN",
    "decode_utf8",
    "field_at",
    "java_trim",
    "parse_log_line",
    "split_tokens",
    "utc_date",
    "window_start",
]
