"""Repair malformed log lines that the positional parser misreads.

A malformed line is split at each record boundary, and each fragment is parsed by field patterns instead
of positions. No values are imputed: a field that may itself be truncated is left null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    initcap,
    lag,
    lead,
    left,
    length,
    lit,
    lpad,
    overlay,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    row_number,
    size,
    split,
    substring_index,
    trim,
    when,
)

from logtally.functions.addresses import IPV4_PATTERN
from logtally.functions.log_fields import (
    TIME_PATTERN,
    build_timestamp,
    null_if_blank,
    parse_time_and_offset,
    parse_log_date,
)
from logtally.functions.strings import regexp_extract_or_null
from logtally.operators.prefixes import longest_prefix_match
from logtally.sources.scratch import stage

_ADDRESS = rf"{IPV4_PATTERN}|\p{{XDigit}}{{0,4}}(?::\p{{XDigit}}{{0,4}}){{2,7}}"
_HOST = rf"(?:{_ADDRESS}|[\d.-]*[A-Za-z][\w.-]*)"
_WORD = r'[^\s"\[\]]+'
_LOOSE_DATE = r"\d\d?/[A-Za-z]{3}/(?!0000)\d{4}"
_TIMESTAMP = rf"\d\d/[A-Z][a-z][a-z]/\d{{4}}:{TIME_PATTERN}"
_PROTOCOL = r"HTTP/\d(?:\.\d)?"

# An empty or single-token request reflects what the client sent, so it does not make the line malformed.
_WELL_FORMED_LINE = (
    rf'^{_HOST} {_WORD} {_WORD} \[{_TIMESTAMP}\] "(?:[^ "]+ [^ "]+(?: {_PROTOCOL})?|[^ "]* ?)"'
    rf' {_WORD} {_WORD}(?: "[^"]*"| {_WORD})*+\z'
)
_AFTER_HOST = rf"(?= \S+ \S+ \[{_LOOSE_DATE})"
_BEFORE_METHOD = r'(?:^|\] |^\S+ )"'
_END_OF_PATH = rf'(?: {_PROTOCOL}"| H[HTP/\d.]*\z|"(?= \d|\z))'
_RESPONSE = r'" \d{3} (?:\+?\d+|-)'


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return one row per request recovered from a malformed line, deduplicating resent lines.

    ``piece`` numbers the requests within a ``line_id``, and ``damage`` is ``glued``, ``cut``, ``quoting``,
    ``spacing`` or ``format``. If the client, time, request and response are all recovered, ``repaired_line`` is a
    well-formed line that every log job parses correctly.
    """
    # Extract both the malformed lines and the hosts of the well-formed lines in a single scan.
    classified = stage(
        lines.withColumn("is_intact", col("line").rlike(_WELL_FORMED_LINE))
        .select(
            when(col("is_intact"), substring_index("line", " ", 1)).alias("known_host"),
            *(
                when(~col("is_intact"), col(name)).alias(name)
                for name in ("line_id", "line")
            ),
        )
        .distinct()
    )
    fragments = _split_records(
        classified.select("line_id", "line").dropna(),
        classified.select("known_host").dropna(),
    )
    requests = _parse_leniently(fragments).filter(
        coalesce("method", "status", "time_text").isNotNull()
    )
    return requests.select(
        "line_id",
        row_number()
        .over(Window.partitionBy("line_id").orderBy("index"))
        .alias("piece"),
        _classify_corruption().alias("damage"),
        *(
            "client_ip",
            "user_name",
            "log_date",
            "request_time",
            "method",
            "path",
            "protocol",
            "status",
        ),
        col("size").try_cast("bigint").alias("bytes"),
        "referrer",
        "agent",
        _rebuild_line().alias("repaired_line"),
    )


def _split_records(malformed: DataFrame, known_hosts: DataFrame) -> DataFrame:
    """Split lines into one row per record, with its content in ``text``.

    In concatenated records, the host runs into the end of the previous record, as in ``HTTP/1.110.0.0.7``. The host is
    taken to be the longest suffix that matches the client of a well-formed line, falling back to a suffix that looks
    like an IP address. A record that is only a prefix of the next one is dropped.
    """
    parts = split(trim("line"), _AFTER_HOST)
    parts = malformed.select(
        "line_id", size(parts).alias("parts"), posexplode(parts).alias("index", "part")
    )
    is_last = col("index") == col("parts") - 1
    parts = parts.withColumn(
        "ending", when(~is_last, reverse(substring_index("part", " ", -1)))
    )
    reversed_hosts = known_hosts.withColumn("ending", reverse("known_host"))
    next_host = coalesce(
        regexp_extract_or_null("part", rf"^({_HOST})\z"),
        "known_host",
        regexp_extract_or_null("part", rf"({_ADDRESS})\z"),
        lit(""),
    )
    line_window = Window.partitionBy("line_id").orderBy("index")
    record_body = left("part", length("part") - length("next_host"))
    return (
        longest_prefix_match(parts, "ending", reversed_hosts, "ending", "known_host")
        .withColumn("next_host", when(is_last, "").otherwise(next_host))
        .withColumn(
            "text", concat(lag("next_host", 1, "").over(line_window), record_body)
        )
        .filter(col("text") != "")
        .select(
            "line_id",
            "index",
            "text",
            is_last.alias("is_last"),
            (count("*").over(Window.partitionBy("line_id")) > 1).alias("is_glued"),
            lead("text", 1, "")
            .over(line_window)
            .startswith(col("text"))
            .alias("is_false_start"),
        )
        .filter(~col("is_false_start"))
    )


def _parse_leniently(fragments: DataFrame) -> DataFrame:
    """Add the fields parsed from each fragment's whitespace-normalised text, ``tidy``."""

    def extract(pattern: str) -> Column:
        return regexp_extract_or_null("tidy", f"(?s){pattern}")

    padded_date = lpad(extract(rf"\[({_LOOSE_DATE})"), 11, "0")
    date_text = col("date_text")
    time_text = col("time_text")
    size_pattern = r'" \d{3} \+?(\d+|-)'
    path = extract(rf'{_BEFORE_METHOD}[A-Z]+ ([^"].*?){_END_OF_PATH}')
    fields = {
        "client_ip": extract(rf'^({_HOST}) (?:\S+ \S+ \[|"[A-Z]+ )'),
        "user_name": null_if_blank(extract(r"^(?:\S+ )?\S+ (\S+) \[\d")),
        "log_date": parse_log_date(date_text),
        "request_time": build_timestamp(
            parse_log_date(date_text), *parse_time_and_offset(time_text)
        ),
        "method": extract(f"{_BEFORE_METHOD}([A-Z]+) "),
        "path": replace(_escape_quotes(path), lit(" "), lit("%20")),
        "protocol": extract(rf'({_PROTOCOL}(?=")|HTTP/\d\.\d\z)'),
        "status": extract(r'" (\d{3})(?: |\z)'),
        "size": when(col("is_last"), extract(rf"{size_pattern}(?: |\z)")).otherwise(
            extract(f"{size_pattern} ")
        ),
        "referrer": _escape_quotes(
            null_if_blank(extract(rf'{_RESPONSE} "(.*?)"(?: "|\z)'))
        ),
        "agent": _escape_quotes(
            null_if_blank(
                extract(rf'{_RESPONSE} "(?>.*?" ")(.*?)(?<!\\)"(?: ["\d]|\z)')
            )
        ),
    }
    return (
        fragments.withColumn("tidy", trim(regexp_replace("text", r"[ \t]+", " ")))
        .withColumn(
            "date_text", overlay(padded_date, initcap(padded_date.substr(4, 3)), 4)
        )
        .withColumn(
            "time_text",
            concat(date_text, extract(rf"\[{_LOOSE_DATE}(:{TIME_PATTERN})")),
        )
        .withColumns(fields)
    )


def _escape_quotes(text: Column) -> Column:
    return regexp_replace(text, r'\\?"', "%22")


def _classify_corruption() -> Column:
    text = col("text")
    has_inner_quote = col("tidy").rlike(r'\\"|[^ ]"[^ ]')
    has_unclosed_quote = col("tidy").rlike(r' "[^"]*\z')
    is_truncated = col("client_ip").isNull() | col("size").isNull() | has_unclosed_quote
    has_space_in_path = text.rlike(rf'"[A-Z]+ [^" ]+ [^"]+ {_PROTOCOL}"')
    was_only_padded = text.rlike(_WELL_FORMED_LINE)
    return (
        when(col("is_glued"), "glued")
        .when(is_truncated, "cut")
        .when(has_inner_quote, "quoting")
        .when((text != col("tidy")) | has_space_in_path | was_only_padded, "spacing")
        .otherwise("format")
    )


def _rebuild_line() -> Column:
    """Format the request in Combined Log Format, or return null if a required field is missing."""
    required = ("client_ip", "request_time", "method", "path", "status", "size")
    line = format_string(
        '%s - %s [%s] "%s" %s %s "%s" "%s"',
        "client_ip",
        coalesce("user_name", lit("-")),
        "time_text",
        concat_ws(" ", "method", "path", "protocol"),
        "status",
        "size",
        coalesce("referrer", lit("-")),
        coalesce("agent", lit("-")),
    )
    return when(concat(*required).isNotNull(), line)
