"""Deterministic surrogate keys.

Each key is a hash of the row's source identifiers, so task retries and job reruns cannot give a row a second key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, sha2

from cardmill.model.declarations import Table


def deterministic_uuid(*key_parts: Column) -> Column:
    """Hash ``key_parts`` into a UUID-formatted key."""
    digest = sha2(concat_ws("/", *key_parts), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def generate_key(key_name: str | Column, feed: Table) -> Column:
    """Generate the surrogate key for column ``key_name`` of the row created by the current ``feed`` event."""
    return deterministic_uuid(
        lit(key_name), lit(feed.name), col(feed.key).cast("string")
    )
