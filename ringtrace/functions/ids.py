"""Column expressions for ``name:type`` ids, such as ``ada:user`` or ``DE-7:bank``. The full string is the key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringtrace.functions.text import first_two_fields, null_if_empty

USER_SUFFIX = "user"
LABEL_LENGTH = 10

# Standard attribute types: mobile number, postal address, e-mail address, bank account and payment card.
ATTRIBUTE_TYPES = ("handy", "post", "mail", "bank", "card")


def id_name(column: Column | str) -> Column:
    """Return the substring before the first colon, which may be empty."""
    return F.substring_index(column, ":", 1)


def id_type(column: Column | str) -> Column:
    """Return the second colon-separated field, or null if it is missing or empty."""
    return null_if_empty(first_two_fields(column, ":")[1])


def required_id_type(column: str) -> Column:
    """Like ``id_type``, but an id without a type fails the job."""
    return F.coalesce(
        id_type(column), F.raise_error(F.concat(F.lit("id without a type: "), column))
    )


def is_user(column: Column | str, suffix: str = USER_SUFFIX) -> Column:
    """Check whether the id ends with ``suffix``. No preceding colon is required, so ``x:superuser`` also matches."""
    return F.endswith(column, F.lit(suffix))


def has_both_ends() -> Column:
    """Check that ``src`` and ``dst`` are both non-null and non-empty. Blank values must never link users."""
    return F.expr("src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''")


def opaque_label(column: Column | str, secret: str, attempt: int = 0) -> Column:
    """Hash the id to ten uniformly distributed alphanumeric characters, untraceable without ``secret``."""
    digest = F.unhex(F.sha2(F.concat(F.lit(f"{secret}:{attempt}:"), column), 256))
    return F.substring(F.regexp_replace(F.base64(digest), "[+/=]", ""), 1, LABEL_LENGTH)


def add_scope(scope: Column | str, column: Column | str) -> Column:
    """Prefix an id with a colon-free scope, so that one job can process multiple independent graphs.

    Sort order is preserved within each scope.
    """
    return F.concat_ws(":", scope, column)


def get_scope(column: Column | str) -> Column:
    return id_name(column)


def strip_scope(column: str) -> Column:
    return F.expr(f"substring({column}, instr({column}, ':') + 1)")


def set_fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into a fingerprint made of its size and a 128-bit hash.

    The fingerprint is fixed-width and supports map-side aggregation, so sets of any size can be compared
    without collecting their elements.
    """
    return F.expr(
        f"struct(count(1) AS size, bit_xor(xxhash64(1, {column})) AS low,"
        f" bit_xor(xxhash64(2, {column})) AS high)"
    )
