"""Column expressions for parsing access-log lines.

A well-formed line looks like this, with the last two fields optional::

    host ident user [09/Dec/2020:23:59:59 -0700] "method path protocol" status size "referrer" "agent"

Each field is extracted independently by position, so a malformed line still yields its remaining fields.
Trailing empty tokens count as missing. A missing field is null, which is distinct from the empty string.
A backslash does not escape a quote, and nothing is decoded or case-folded.

Parsing dominates the runtime of most jobs, so lines are split on single-character delimiters and the longer
regular expressions run only on malformed lines. None of the expressions raise on invalid input.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    octet_length,
    replace,
    rtrim,
    split,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    trim,
    unix_date,
    when,
)

from logtally.functions.periods import DAY_SECONDS
from logtally.functions.strings import regexp_extract_or_null, text_after

DEFAULT_SITE = "https://www.site.example"

COMMON_FIELDS = (
    "client_ip",
    "n_tokens",
    "method",
    "path",
    "status",
    "bytes_raw",
    "bytes",
    "log_date",
)
COMMON_FIELDS_SCHEMA = (
    "client_ip string, n_tokens int, method string, path string, status string, "
    "bytes_raw string, bytes bigint, log_date date"
)
COMBINED_FIELDS = (
    "user_name",
    "request_time",
    "protocol",
    "resource",
    "query_string",
    "referrer",
    "agent",
)

# Date and time formats used in access logs.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
DATE_PATTERN = r"\d\d/.../(?!0000)\d\d\d\d"
TIME_PATTERN = r"\d\d:[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d"


def build_parsing_steps(
    line: Column, site: str = DEFAULT_SITE
) -> list[dict[str, Column]]:
    """Return column mappings to apply in order: shared intermediate columns first, then the parsed fields.

    ``referring_page`` is populated only for referrers from the ``site`` origin.
    """
    segment_columns = {
        "_quoted": split(line, '"', 4),
        "_time": when(
            line.contains("]"), text_after(substring_index(line, "]", 1), "[")
        ),
    }
    time_of_day, offset = parse_time_and_offset(col("_time"))
    token_columns = {
        "_request": split(rtrim(get("_quoted", 1)), " ", 4),
        "_response": split(_trim_response_text(get("_quoted", 2), line), " ", 3),
        "_headers": split(get("_quoted", 3), '"', 4),
        "_day": when(
            col("_time").rlike(f"^{DATE_PATTERN}:"), parse_log_date(col("_time"))
        ),
        "_clock": time_of_day,
        "_offset": offset,
    }
    trimmed_line = rtrim(line)
    has_tokens = (line == "") | (trimmed_line != "")
    space_count = octet_length(trimmed_line) - octet_length(replace(line, lit(" ")))
    method = get("_request", 0)
    path = get("_request", 1)
    size = get("_response", 1)
    referrer = get("_headers", 0)
    # A request containing only spaces has no method. An empty request counts as missing unless more text follows.
    has_method = (method != "") | line.rlike(r'^[^"]*"(?: *[^ "]|"+[^"])')
    fields = {
        "client_ip": when(has_tokens, substring_index(line, " ", 1)),
        "n_tokens": when(has_tokens, space_count + 1).otherwise(0),
        "method": when(has_method, method),
        "path": path,
        "status": get("_response", 0),
        "bytes_raw": size,
        "bytes": when(size.rlike(r"^[+-]?\d+\z"), size.try_cast("bigint")),
        "log_date": col("_day"),
        "user_name": regexp_extract_or_null(line, r"^[^ ]* [^ ]* (?!- )([^ ]+) \["),
        "request_time": build_timestamp(col("_day"), col("_clock"), col("_offset")),
        "protocol": get("_request", 2),
        "resource": substring_index(path, "?", 1),
        "query_string": text_after(path, "?"),
        "referrer": null_if_blank(referrer),
        "agent": null_if_blank(get("_headers", 2)),
        "referring_page": when(
            referrer.startswith(f"{site}/"),
            substring_index(substr(referrer, lit(len(site) + 1)), "?", 1),
        ),
    }
    return [segment_columns, token_columns, fields]


def _trim_response_text(segment: Column, line: Column) -> Column:
    """Trim spaces and control characters from the segment after the request, using plain ``trim`` in the usual case."""
    trimmed = regexp_extract_or_null(
        line, r'^[^"]*"[^"]*"(?="*[^"])[\x00-\x20]*+((?:[^"]*[^\x00-\x20"])?)'
    )
    return when(segment.rlike(r"^ \d\d\d (?:\d+|-) ?\z"), trim(segment)).otherwise(
        trimmed
    )


def parse_log_date(text: Column) -> Column:
    """Parse a leading date such as ``09/Dec/2020``, returning null if it is invalid."""
    month_numbers = map_from_arrays(
        lit(list(MONTHS)), lit([f"-{month}-" for month in range(1, 13)])
    )
    return concat(
        text.substr(8, 4), month_numbers[text.substr(4, 3)], text.substr(1, 2)
    ).try_cast("date")


def parse_time_and_offset(text: Column) -> tuple[Column, Column]:
    """Time of day and offset of text like ``09/Dec/2020:23:59:59 -0700``, as the numbers 235959 and -700."""
    has_time = text.substr(13, 15).rlike(rf"^{TIME_PATTERN}\z")
    time_of_day = replace(text.substr(13, 8), lit(":"))
    offset = text.substr(22, 5)
    return when(has_time, time_of_day.try_cast("int")), when(
        has_time, offset.try_cast("int")
    )


def build_timestamp(day: Column, time_of_day: Column, offset: Column) -> Column:
    """Build a timestamp from the results of :func:`parse_log_date` and :func:`parse_time_and_offset`.

    Returns null if the date, time or offset is invalid.
    """

    def to_seconds(hhmmss: Column) -> Column:
        return (
            (hhmmss / 10_000).cast("int") * 3_600
            + (hhmmss / 100).cast("int") % 100 * 60
            + hhmmss % 100
        )

    epoch_seconds = (
        unix_date(day).cast("bigint") * DAY_SECONDS
        + to_seconds(time_of_day)
        - to_seconds(offset * 100)
    )
    return when(
        (time_of_day < 24_00_00) & (F.abs(offset) <= 18_00),
        timestamp_seconds(epoch_seconds),
    )


def null_if_blank(text: Column) -> Column:
    """Replace the empty string and ``-`` (the log placeholder for a missing value) with null."""
    return when(~text.isin("", "-"), text)


def format_log_date(day: date) -> str:
    """Format a date in access-log format, independent of locale."""
    return f"{day.day:02}/{MONTHS[day.month - 1]}/{day.year:04}"


def is_on_date(day: date) -> Column:
    """Check whether a parsed line's ``log_date`` equals ``day``."""
    return col("log_date") == lit(day.isoformat()).cast("date")


def is_page_request() -> Column:
    """Check whether a parsed line requests a page rather than an asset such as an image or script."""
    return substring("resource", -5, 5).rlike(r"(?:/|\.html)\z")


def serves_page() -> Column:
    """Check whether a parsed line is a successful GET request for a page."""
    return (
        is_page_request() & (col("method") == "GET") & col("status").isin("200", "304")
    )


def is_page_view() -> Column:
    """Check whether a parsed line is a successful GET request for a page and has a valid timestamp."""
    return serves_page() & col("request_time").isNotNull()
