"""Salted identifier hashing.

An identifier is replaced by the lower-case hex SHA-256 of its UTF-8 text followed by a secret
salt. NULL is hashed as the empty string, so the hash is never NULL and NULL and '' ids share one
pseudonym (and therefore still join each other, as they did before hashing).

This is pseudonymisation, not anonymisation: whoever holds the salt can re-identify by hashing
candidate ids. The salt is always a required argument with no default.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from veiled_orders.functions._col import ColumnOrName, as_col


def require_salt(salt: str) -> str:
    """Return ``salt`` if it is a non-empty string, else raise: hashing without a salt is refused."""
    if not isinstance(salt, str) or salt == "":
        raise ValueError("a non-empty salt string is required for hashing identifiers")
    return salt


def id_key(c: ColumnOrName) -> Column:
    """The value an identifier is matched on: NULL reads as '' (the same rule the hash applies)."""
    return F.coalesce(as_col(c).cast("string"), F.lit(""))


def hash_id(c: ColumnOrName, salt: str) -> Column:
    """sha256(coalesce(value, '') || salt) as 64 lower-case hex characters; never NULL."""
    return F.sha2(F.concat(id_key(c), F.lit(require_salt(salt))), 256)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_hash_function(spark: SparkSession, salt: str, name: str = "hash_id") -> None:
    """Register ``name(value STRING) RETURNS STRING`` as a deterministic session SQL function.

    It is a SQL function, not a Python UDF: Catalyst inlines its body into generated code, so
    ``SELECT hash_id(customer_id) FROM customers`` plans exactly like the DataFrame form.
    The salt is bound into the function body at registration.
    """
    if not name.isidentifier():
        raise ValueError(f"invalid function name: {name!r}")
    literal = _sql_string_literal(require_salt(salt))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS STRING "
        f"DETERMINISTIC RETURN sha2(concat(coalesce(value, ''), {literal}), 256)"
    )


REDACTION_CONF = "spark.sql.redaction.string.regex"


# What follows in a line of a plan where an identifier is hashed; the pattern itself is no secret.
_HASHED = r"(?<=sha2\()[^\n]*"


def redact_salt_in_plans(spark: SparkSession) -> None:
    """Hide the salt in the plans that Spark prints (``explain``, logs, plan texts of an event log).

    The salt is a literal inside every hash expression, so the session's redaction pattern is
    extended to what these expressions hold. Spark doesn't redact the single plan nodes that it
    also writes to an event log: whoever may read that log can find the salt there.
    """
    current = spark.conf.get(REDACTION_CONF, None)
    if not current:
        spark.conf.set(REDACTION_CONF, _HASHED)
    elif _HASHED not in current:
        spark.conf.set(REDACTION_CONF, f"{current}|{_HASHED}")
