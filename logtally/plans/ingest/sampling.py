"""Sample the log by client for experimentation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

DEFAULT_FRACTION = 0.1

_HASH_BUCKETS = 1 << 32


def sample_clients(
    log: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0
) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the clients, keeping their sessions and totals complete.

    Clients are selected by a hash of their IP address and the ``seed``. The selection needs no shuffle and is
    deterministic across runs and logs.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), "client_ip"), lit(_HASH_BUCKETS))
    return log.filter(
        col("client_ip").isNotNull() & (bucket < fraction * _HASH_BUCKETS)
    )
