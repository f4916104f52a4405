"""Column expressions for combined-format access-log lines.

All of these are built-in Spark expressions (regex, split, casts), so they
stay inside whole-stage code generation and work on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The access-log grammar, as a Java regex.  Nine fields separated by single
# spaces: optional dotted IPv4 (no range check), client, user, the shortest
# bracketed time, the quoted request, a three-digit status, bytes, and the
# quoted referer and agent.
LOG_PATTERN = (
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) '
    r'"(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"'
)
# The whole line must match: \A and \z, so a trailing newline is not allowed.
LOG_LINE = r"\A" + LOG_PATTERN + r"\z"

LOG_FIELDS = ["ip", "client", "user", "time_text", "request", "status",
              "bytes", "referer", "agent"]

# The bracketed time: the text after "[" up to the first space followed by
# more text and the closing bracket.  The zone after the space is ignored.
TIME_IN_BRACKETS = r"\[(.*?) .+\]"
# Day, English month abbreviation, year, hour, minute, second.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# Separator for splitting one regex replacement into the nine fields.  Lines
# that contain it take the slower per-group path, so any text is handled.
_SEP = "\u001f"
_TEMPLATE = _SEP.join(f"${i}" for i in range(1, 10))

# The strict rule's marker for a request without exactly three pieces, and
# the lenient rule's marker for a line that fails the grammar.
ERROR_URL = "[error]"
BAD_LINE = "error"


def is_valid_line(value: Column) -> Column:
    """True when the whole line matches the grammar; NULL text is not valid."""
    return F.coalesce(value.rlike(LOG_LINE), F.lit(False))


def log_fields(value: Column) -> Column:
    """Array of the nine captured fields of a valid line (undefined otherwise).

    One regex replacement rewrites the line as the nine groups joined by a
    control character, which is then split; a line that already holds that
    character falls back to one extraction per group.
    """
    fast = F.split(F.regexp_replace(value, LOG_LINE, _TEMPLATE), _SEP, -1)
    slow = F.array(*[F.regexp_extract(value, LOG_LINE, i) for i in range(1, 10)])
    return F.when(F.instr(value, _SEP) > 0, slow).otherwise(fast)


def parse_access_log(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns plus ``is_valid`` and the nine named fields.

    Fields are NULL for invalid lines, and an absent IP (the line starts
    with the space) is NULL as well.  The match and the field array are
    computed once per line, apart from the projections that use them.
    """
    # A one-row generator holds the match: filters on the fields cannot be
    # pushed beneath it, so they never carry a second copy of the regex.
    # Only a match yields nine fields, unless the line holds the separator.
    matched = df.select(*keep, F.inline(F.array(F.struct(
        F.when(F.instr(F.col(value), _SEP) > 0, is_valid_line(F.col(value))).alias("_matches"),
        log_fields(F.col(value)).alias("_fields")))))
    valid = F.coalesce(F.col("_matches"), F.size("_fields") == len(LOG_FIELDS), F.lit(False))
    cols = []
    for i, name in enumerate(LOG_FIELDS):
        field = F.get(F.col("_fields"), i)
        if name == "ip":
            field = F.nullif(field, F.lit(""))
        cols.append(F.when(valid, field).alias(name))
    return matched.select(*keep, valid.alias("is_valid"), *cols)


def event_time(time_text: Column) -> Column:
    """Timestamp of the bracketed time text, read as UTC; the zone is dropped.

    NULL for a NULL text, no space, one-digit days, impossible dates and
    anything else that does not fit the pattern.  The literal offset makes
    the instant independent of the session time zone.
    """
    inner = F.regexp_extract(time_text, TIME_IN_BRACKETS, 1)
    return F.when(
        inner != "",
        F.try_to_timestamp(F.concat(inner, F.lit(" +0000")),
                           F.lit(LOG_TIME_FORMAT + " Z")))


def request_pieces(request: Column) -> Column:
    """The request split at every single space after removing trailing spaces."""
    return F.split(F.rtrim(request), " ", -1)


def strict_url(valid: Column, request: Column) -> Column:
    """Second piece of a three-piece request, else ``[error]``."""
    pieces = request_pieces(request)
    return F.when(valid & (F.size(pieces) == 3), F.get(pieces, 1)).otherwise(F.lit(ERROR_URL))


def lenient_url(valid: Column, request: Column) -> Column:
    """Second request piece, ``[error]`` if none, ``error`` for a bad line."""
    pieces = request_pieces(request)
    return (F.when(~valid, F.lit(BAD_LINE))
            .otherwise(F.coalesce(F.get(pieces, 1), F.lit(ERROR_URL))))


def status_code(status: Column) -> Column:
    """The three-digit status text as an integer (NULL when absent)."""
    return status.try_cast("int")


def status_class(valid: Column, status: Column) -> Column:
    """``Success`` for 2xx, ``Failure`` for 5xx, ``Other`` for the rest and bad lines."""
    code = status.try_cast("int")
    return (F.when(valid & code.between(200, 299), F.lit("Success"))
            .when(valid & code.between(500, 599), F.lit("Failure"))
            .otherwise(F.lit("Other")))


def batch_time(ts: Column) -> Column:
    """End of the one-second bucket: the time truncated to the second, plus 1 s."""
    return F.timestamp_seconds(F.unix_seconds(ts) + F.lit(1))


def hour_start(ts: Column) -> Column:
    """The whole UTC hour holding the time (epoch arithmetic, zone independent)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def minute_start(ts: Column) -> Column:
    """The whole UTC minute holding the time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def all_digits(text: Column) -> Column:
    """True for a non-empty text of ASCII digits only."""
    return F.coalesce(text.rlike(r"\A[0-9]+\z"), F.lit(False))
