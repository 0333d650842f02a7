"""Column expressions for text: tokenising, field extraction, byte decoding, trimming.

Every function here returns a native Spark ``Column``; nothing runs in Python per row,
so the expressions stay inside whole-stage code generation and work the same on batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set Java's String.trim() strips from both ends.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Characters with a special meaning in a Java regular expression.
_REGEX_SPECIAL = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_pattern(delimiter: str) -> str:
    """Java regex matching ``delimiter`` literally (``split`` takes a regex)."""
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in _REGEX_SPECIAL else delimiter
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line``, split on single U+0020 spaces like Java's ``split(" ")``.

    A line equal to '' gives one empty token; otherwise trailing spaces are dropped (Java
    drops trailing empty strings), a line that is then empty gives no token, and the rest
    splits at every space, keeping the empty tokens that leading or doubled spaces make.
    Tabs, CR, other blanks, case and punctuation stay inside tokens. A null line gives null.
    """
    line = _col(line)
    trimmed = F.rtrim(line)  # Spark's rtrim strips U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def field_at(line: Column | str, delimiter: str = ":", index: int = 1) -> Column:
    """Field ``index`` (zero-based) of ``line`` split at ``delimiter``, as Java's ``split`` gives it.

    Trailing empty fields are removed first, as Java does, and the field is taken exactly,
    without trimming. Where Java's ``split(d)(i)`` would throw because the field does not
    exist, the result is null, so callers can route such lines aside instead of failing.
    """
    line = _col(line)
    if len(delimiter) == 1:
        # Stripping trailing delimiters removes exactly the trailing empty fields.
        parts = F.split(F.rtrim(line, F.lit(delimiter)), _literal_pattern(delimiter))
    else:
        parts = _drop_trailing_empty(F.split(line, _literal_pattern(delimiter)))
    return F.get(parts, index)


def _drop_trailing_empty(parts: Column) -> Column:
    """Remove trailing '' elements from an array of strings."""
    last_filled_from_end = F.array_position(F.transform(F.reverse(parts), lambda x: x != ""), True)
    keep = F.when(last_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - last_filled_from_end + 1
    )
    return F.slice(parts, 1, keep)


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid sequence becoming U+FFFD (Java's rule)."""
    return F.make_valid_utf8(_col(data).cast("string"))


def java_trim(text: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, as Java's ``String.trim`` does."""
    return F.btrim(_col(text), F.lit(JAVA_TRIM_CHARS))


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the tumbling ``seconds``-long window, aligned to the Unix epoch, holding ``ts``."""
    return F.window(_col(ts), f"{int(seconds)} seconds")["start"]


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))
