"""Synthetic links for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ID templates for a synthetic user and their five attributes; %d is the user's number.
_USER_PATTERN = "user%d:user"
_ATTRIBUTE_PATTERNS = (
    "0162-%d:handy",
    "street-%d:post",
    "user-%d@mail.com:mail",
    "DE-%d:bank",
    "%d:card",
)


def generate_links(ids: DataFrame) -> DataFrame:
    """Generate a user with five unshared attributes for each ``id`` in ``ids``, e.g. ``spark.range(200_000)``."""

    def format_id(pattern: str):
        prefix, suffix = pattern.split("%d")
        return F.concat(F.lit(prefix), F.col("id").cast("string"), F.lit(suffix))

    attributes = F.array(*map(format_id, _ATTRIBUTE_PATTERNS))
    return ids.select(
        format_id(_USER_PATTERN).alias("src"), F.explode(attributes).alias("dst")
    )
