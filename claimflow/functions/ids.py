"""Repeatable surrogate ids.

An id is the first 128 bits (32 lowercase hex digits) of SHA-256 over the
entity name and the key parts. Each part is length-prefixed and a NULL part is
written as ``~``, which no length prefix can produce, so distinct keys and
distinct entities never share an encoding. Ids depend on values only, never
on partitioning or run, so rerunning a batch reproduces them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_encoding(entity: str, *parts) -> Column:
    """The injective text that is hashed into an id."""
    encoded = [F.lit(f"{len(entity)}:{entity}")]
    for part in parts:
        text = (F.col(part) if isinstance(part, str) else part).cast("string")
        encoded.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.concat(*encoded)


def surrogate_id(entity: str, *parts) -> Column:
    """32 hex digits identifying ``parts`` within ``entity``."""
    return F.substring(F.sha2(key_encoding(entity, *parts), 256), 1, 32)
