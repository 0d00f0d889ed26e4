"""Independent SQL statements of what the jobs return, used to test them.

Each statement lives in a ``.sql`` file beside the module that computes the same result and
is written for DuckDB over the raw tables registered as views under their own names. A
statement that hashes identifiers writes the salt as ``$SALT``; ``$SQL(name)`` stands for
the statement ``name.sql`` as a parenthesised subquery, so composite results reuse the
statements of their parts.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("veiled_orders.operators", "veiled_orders.plans", "veiled_orders.streaming")
_INCLUDE = re.compile(r"\$SQL\((\w+)\)")


def _text(name: str) -> str:
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8").strip().rstrip(";")
    raise FileNotFoundError(f"no reference statement {name}.sql")


def _expand(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular reference statement: {' -> '.join(seen + (name,))}")
    text = _text(name)
    return _INCLUDE.sub(lambda m: "(\n" + _expand(m.group(1), seen + (name,)) + "\n)", text)


def reference_sql(name: str, salt: str | None = None, **params: str) -> str:
    """The statement ``<name>.sql`` with includes expanded and ``$SALT`` (and any ``$PARAM``) bound."""
    text = _expand(name)
    values = {"SALT": salt, **{k.upper(): v for k, v in params.items()}}
    for key, value in values.items():
        token = "$" + key
        if token in text:
            if value is None:
                raise ValueError(f"{name}.sql needs {token}")
            text = text.replace(token, value.replace("'", "''"))
    return text
