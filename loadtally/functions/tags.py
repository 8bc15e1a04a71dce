"""Convert hosts and messages to short tags for use in metric keys.

Metric stores treat a dot as a hierarchy separator, so tags never contain dots. Whitespace and case
are preserved, and lengths are measured in code points.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, substring, substring_index

TAG_LENGTH = 30

HOST_TAG_SQL = "substring(split_part(coalesce(host, ''), '.', 1), 1, 30)"
MESSAGE_TAG_SQL = "replace(substring(coalesce(message, ''), 1, 30), '.', '_')"


def first_label(host: Column | str) -> Column:
    """Return the hostname up to its first dot, or the first octet of an IP address."""
    return substring_index(host, ".", 1)


def host_tag(host: Column | str = "host") -> Column:
    """Return the host's first label, truncated to `TAG_LENGTH`. A null host yields an empty tag."""
    return substring(coalesce(first_label(host), lit("")), 1, TAG_LENGTH)


def message_tag(message: Column | str) -> Column:
    """Truncate a message to `TAG_LENGTH` and replace dots with underscores. Null yields an empty tag."""
    prefix = substring(coalesce(message, lit("")), 1, TAG_LENGTH)
    return replace(prefix, lit("."), lit("_"))
