"""Export a pseudonymized copy of the log for external analysts."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    sha2,
    substring,
    substring_index,
    unhex,
)

from logtally.plans.ingest.quarantine import first_failed_check
from logtally.sources.access_log import filter_parsed
from logtally.sources.reports import check_output_unused, write_report
from logtally.sources.scratch import stage, staged_size

_HASH_BLOCK_BYTES = 64


def export_log(log: DataFrame, output_dir: str, secret: bytes) -> tuple[DataFrame, int]:
    """Write valid lines to a new directory without IP addresses, user names, query strings, referrers or user agents.

    Returns the exported rows (``line_id`` if present, ``client_alias`` and ``line_rest``) and the number of rows
    excluded. Malformed lines are excluded because sensitive data could appear anywhere in them.
    """
    check_output_unused(log.sparkSession, output_dir)
    timestamp = substring_index(substring_index("line", "]", 1), "[", -1)
    line_rest = format_string(
        '- - [%s] "%s %s" %s %s', timestamp, "method", "resource", "status", "bytes_raw"
    )
    id_cols = [name for name in log.columns if name == "line_id"]
    valid = filter_parsed(log, first_failed_check().isNull())
    exported = stage(
        valid.select(
            *id_cols,
            pseudonymize_client(secret).alias("client_alias"),
            line_rest.alias("line_rest")
        )
    )
    write_report(
        exported.select(concat_ws(" ", "client_alias", "line_rest").alias("line")),
        output_dir,
    )
    return exported, log.count() - staged_size(exported).rows


def pseudonymize_client(secret: bytes) -> Column:
    """Return the first 128 bits of the client IP's HMAC-SHA-256. The IP cannot be brute-forced without the secret."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = (
        sha256(secret).digest() if len(secret) > _HASH_BLOCK_BYTES else secret
    ).ljust(_HASH_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    digest = sha2(
        concat(
            outer_key,
            unhex(sha2(concat(inner_key, col("client_ip").cast("binary")), 256)),
        ),
        256,
    )
    return substring(digest, 1, 32)
