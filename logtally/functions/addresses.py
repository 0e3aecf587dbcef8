"""Convert IPv4 addresses and CIDR blocks to bit strings, so that CIDR membership becomes a prefix match."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    conv,
    left,
    lpad,
    split,
    substring_index,
    transform,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def ipv4_to_bits(address: Column) -> Column:
    """Return the 32 bits of a dotted-decimal address as a string, or null if it is invalid or has leading zeros."""
    octets = split(address, r"\.")
    bits = array_join(
        transform(octets, lambda octet: lpad(conv(octet, 10, 2), 8, "0")), ""
    )
    return when(address.rlike(rf"^{IPV4_PATTERN}\z"), bits)


def cidr_prefix_bits(cidr: Column) -> Column:
    """The leading bits that a block such as ``10.64.0.0/14`` fixes; null if it is malformed."""
    bits = ipv4_to_bits(substring_index(cidr, "/", 1))
    prefix_length = substring_index(cidr, "/", -1).try_cast("int")
    return when(cidr.rlike(r"^[^/]*/(?:3[0-2]|[12]?\d)\z"), left(bits, prefix_length))
