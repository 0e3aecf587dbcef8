"""URL filtering with an inverted index of rules, so that each URL is checked against only a few of them.

Each rule is indexed by its rarest literal token: an alphanumeric run that every matching URL must contain.
URLs are joined to the index on their tokens, and only the resulting candidates' regular expressions are evaluated.
Everything uses built-in expressions and joins, so the rule table can be as large as a public blocklist.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from logtally.functions.strings import ascii_lower
from logtally.llm.corpus import create_literal_df
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import stage

# Pages that make poor training text: advertising, gambling, adult and account pages, listings and binary files.
BLOCKLIST_PATTERNS = (
    "||ads.",
    "||adserver.",
    "||tracker.",
    "^casino^",
    "^betting^",
    "^porn^",
    "^xxx^",
    "^viagra^",
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/cart^",
    "/checkout^",
    "/search?*q=",
    "/tag/*/page/",
    "^phpsessid=",
    "^sessionid=",
    "^replytocom=",
    "/*.exe|",
    "/*.apk|",
    "/*.zip|",
)

_TOKEN = "[a-z0-9]+"
# Catch-all index key for rules with no indexable token. It is appended to every URL's tokens.
_ANY_TOKEN = ""
_HOST_START = r"^(?:[^/?#]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9]|^|\z)"


def build_site_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table from (verdict, host, path) tuples using :func:`compile_site_rules`."""
    return compile_site_rules(
        create_literal_df(spark, rules, "verdict string, host string, path string")
    )


def build_pattern_rules(
    spark: SparkSession, patterns: Iterable[str] = BLOCKLIST_PATTERNS
) -> DataFrame:
    """Build a rule table from pattern strings using :func:`compile_patterns`."""
    return compile_patterns(
        create_literal_df(spark, ((pattern,) for pattern in patterns), "pattern string")
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules that apply a ``verdict`` to URLs on a ``host`` or its subdomains whose path starts with ``path``.

    Site rules take precedence over patterns. A null path is treated as empty, and rules with a null host or verdict
    are ignored.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    return rules.dropna(subset=["verdict", "host"]).select(
        concat(host, path).alias("name"),
        lit(True).alias("is_site"),
        "verdict",
        concat(
            lit(_HOST_START),
            _escape_regex(host),
            lit("(?![^/?#])"),
            _escape_regex(path),
        ).alias("regex"),
        _indexable_tokens(concat(lit("|"), host, lit("^"), path, lit("*"))).alias(
            "tokens"
        ),
    )


def compile_patterns(rules: DataFrame) -> DataFrame:
    """Compile rules from a ``pattern`` column in Adblock filter syntax. Matching ignores case and the URL scheme.

    ``*`` matches any text and ``^`` matches either end of the URL or one non-alphanumeric character. A leading
    ``||`` anchors at a host label, and ``|`` at the start or the end. A pattern is a block rule unless it starts
    with ``@@``. Null and empty patterns are ignored.
    """
    is_exception = col("pattern").startswith("@@")
    pattern = regexp_replace("pattern", "^@@", "")
    body = regexp_replace(pattern, r"^\|{1,2}|\|\z", "")
    start_anchor = (
        when(pattern.startswith("||"), _HOST_START)
        .when(pattern.startswith("|"), "^")
        .otherwise("")
    )
    end_anchor = when(pattern.endswith("|"), r"\z").otherwise("")
    body_regex = replace(
        replace(_escape_regex(body), lit(r"\*"), lit(".*")), lit(r"\^"), lit(_SEPARATOR)
    )
    return rules.filter(body != "").select(
        col("pattern").alias("name"),
        lit(False).alias("is_site"),
        when(is_exception, "allow").otherwise("block").alias("verdict"),
        concat(lit("(?is)"), start_anchor, body_regex, end_anchor).alias("regex"),
        _indexable_tokens(concat(lit("*"), pattern, lit("*"))).alias("tokens"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each compiled rule by its ``token`` that occurs in the fewest URLs, preferring the longer token on ties."""
    rule_tokens = (
        rules.withColumn("token", explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": _ANY_TOKEN})
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        join_lookup(rule_tokens, token_counts, ["token"], "left")
        .groupBy("name", "is_site", "verdict", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, and a ``verdict`` from the compiled ``rules``.

    The longest matching site rule applies and is reported in ``rule``, with block rules winning ties. If none
    matches, a ``pattern`` applies: allow before block, then the longest. Otherwise the verdict is ``default``.
    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are preserved, and existing
    columns named like the five output columns are overwritten.
    """
    authority, rest = (
        regexp_extract(coalesce("url", lit("")), "(?s)://([^/?#]*)(.*)", n)
        for n in (1, 2)
    )
    passthrough = pages.drop("host", "path", "rule", "verdict", "pattern")
    pages = passthrough.select(
        struct("*").alias("row"), concat(ascii_lower(authority), rest).alias("address")
    )

    address_counts = stage(pages.groupBy("address").count())
    address_tokens = array_distinct(
        regexp_extract_all(ascii_lower("address"), lit(_TOKEN), 0)
    )
    tokens = address_counts.select(
        "address", explode(array_append(address_tokens, _ANY_TOKEN)).alias("token")
    )
    token_counts = stage(tokens.groupBy("token").count())
    candidates = join_lookup(
        tokens, index_rules(rules, token_counts), ["token"], counts=token_counts
    )

    is_exception = ~col("is_site") & (col("verdict") == "allow")
    precedence = struct("is_site", is_exception, length("name"), "verdict", "name")
    matches = candidates.filter(regexp_like("address", "regex"))
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("by"))
    return join_lookup(
        pages, best_matches, ["address"], "left", counts=address_counts
    ).select(
        "row.*",
        regexp_extract("address", "^[^/?#]*", 0).alias("host"),
        regexp_extract("address", "^[^/?#]*([^?#]*)", 1).alias("path"),
        when(col("by.is_site"), col("by.name")).alias("rule"),
        coalesce("by.verdict", lit(default)).alias("verdict"),
        when(~col("by.is_site"), col("by.name")).alias("pattern"),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _indexable_tokens(pattern: Column) -> Column:
    """Extract a pattern's tokens, skipping those next to a wildcard because they may be only part of a URL token."""
    return regexp_extract_all(
        ascii_lower(pattern), lit(f"(?<![a-z0-9*]){_TOKEN}(?![a-z0-9*])"), 0
    )
