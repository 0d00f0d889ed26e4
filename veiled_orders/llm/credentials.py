"""Secrets in whole texts, and credentials whose parts are only telling when they stand together.

Three patterns find secrets that are reported wherever they stand: assignments (``assign``), access
keys (``access``) and long hexadecimal strings (``hex``). Credentials also come in parts that prove
little alone: a login name, a long random string, the address of a service. Such weak parts are
reported only where complementary parts stand near them in the same scope, a block of text without a
blank line:

* ``login``, a name given to a user, account or client, near a secret;
* ``random``, 20 or more characters with digits and letters of both cases, near an access
  identifier (an access key or a login);
* ``endpoint``, a URL or a named host, near a secret and an access identifier.

A part's own pattern may match inside another part; weak parts that overlap a secret are dropped.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.llm.batches import map_column, texts
from veiled_orders.storage import checkpoint_root

#: Kinds of spans, in the order that spans with the same start have.
KINDS = ("assign", "access", "hex", "login", "random", "endpoint")
#: What each kind contributes to a credential.
SECRET, IDENTIFIER, ENDPOINT = 1, 2, 4
ROLES = {"assign": SECRET, "access": IDENTIFIER, "hex": SECRET, "login": IDENTIFIER, "random": SECRET, "endpoint": ENDPOINT}
#: What has to stand near a weak part for it to be reported.
NEEDS = {"login": SECRET, "random": IDENTIFIER, "endpoint": SECRET | IDENTIFIER}
#: How many characters may lie between parts of one credential.
REACH = 300

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LOGIN = re.compile(
    r"""(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@+-]{3,})""", re.IGNORECASE | re.ASCII
)
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{3,}""", re.ASCII)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, int]  # the kind's place in KINDS, start, end


def secrets_of(text: str) -> list[Span]:
    """The spans that are reported wherever they stand; end exclusive, in characters."""
    assigned = _ASSIGN.finditer(text) if "=" in text or ":" in text else ()
    return [
        *[(0, *m.span()) for m in assigned if len(m[2]) >= 12],
        *[(1, *m.span()) for m in _ACCESS.finditer(text)],
        *[(2, *m.span()) for m in _HEX.finditer(text)],
    ]


def looks_random(value: str) -> bool:
    return any(map(str.isdigit, value)) and value != value.lower() and value != value.upper()


def weak_parts_of(text: str, secrets: list[Span]) -> list[Span]:
    """Spans that may belong to a credential and don't overlap one of ``secrets``."""
    assigned = "=" in text or ":" in text
    found = [
        *[(3, *m.span()) for m in (_LOGIN.finditer(text) if assigned else ())],
        *[(4, *m.span()) for m in _RANDOM.finditer(text) if looks_random(m[0])],
        *[(5, *m.span()) for m in (_ENDPOINT.finditer(text) if assigned else ())],
    ]
    if not found or not secrets:
        return found
    # Secrets of different kinds may overlap, so their ends are made to rise with their starts.
    starts, ends, furthest = [], [], 0
    for _, start, end in sorted(secrets, key=lambda span: span[1]):
        furthest = max(furthest, end)
        starts.append(start)
        ends.append(furthest)
    return [span for span in found if not (k := bisect_right(starts, span[2] - 1)) or ends[k - 1] <= span[1]]


def parts_of(text: str) -> list[dict]:
    secrets = secrets_of(text)
    weak = weak_parts_of(text, secrets)
    # A scope matters only where parts may have to be joined.
    blank = [m.start() for m in _BLANK_LINE.finditer(text)] if weak else []
    return [{"kind": kind, "start": start, "end": end, "scope": bisect_right(blank, start)} for kind, start, end in sorted(secrets + weak, key=lambda span: (span[1], span[0]))]


def _by_kind(values: dict[str, int]) -> Column:
    """The value of column ``kind``; 0 for kinds without one."""
    return F.element_at(F.array(*[F.lit(values.get(kind, 0)) for kind in KINDS]), F.col("kind") + 1)


def _cells(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(first / REACH), F.floor(last / REACH)))


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak rows of ``parts`` (row, kind, start, end, scope) with their complements in reach.

    An interval join: every weak part is widened by :data:`REACH` on both sides and meets the parts
    of its scope that overlap this interval. Rows meet by scope and cell of ``REACH`` characters, so
    one text with very many parts is spread over many keys, and a cell holds few parts.
    """
    roles = parts.withColumn("role", _by_kind(ROLES)).withColumn("needs", _by_kind(NEEDS))
    weak = roles.where("needs > 0").select(
        "row", "scope", "kind", "start", "end", "needs", _cells(F.col("start") - REACH, F.col("end") + REACH).alias("cell")
    )
    near = roles.select(
        "row", "scope", "role", F.col("start").alias("near_start"), F.col("end").alias("near_end"),
        _cells(F.col("start"), F.col("end")).alias("cell"),
    )
    met = weak.join(near, ["row", "scope", "cell"]).where(
        (F.col("needs").bitwiseAND(F.col("role")) > 0)
        & (F.col("near_start") <= F.col("end") + REACH)
        & (F.col("start") <= F.col("near_end") + REACH)
    )
    seen = met.groupBy("row", "kind", "start", "end", "needs").agg(F.bit_or("role").alias("roles"))
    return seen.where(F.col("roles").bitwiseAND(F.col("needs")) == F.col("needs")).select("row", "kind", "start", "end")


def find_secrets(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``spans``: all secrets and linked weak parts of each whole text.

    A span has ``kind``, ``start`` and ``end`` (characters from 0, end exclusive); spans are ordered
    by start, then as :data:`KINDS`. A NULL or empty text has none. Rows stay apart even if all their
    columns are equal. What the patterns find is stored once in the shared folder, so that rows keep
    their numbers when a task is run again; texts aren't stored or shuffled.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark)}/credentials-{uuid.uuid4().hex}"

    def parts(column: pa.Array) -> list[pa.Array]:
        fields = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("scope", pa.int32())]))
        return [pa.array(map(parts_of, column.to_pylist()), fields)]

    whole = texts(documents).select(F.struct(*keep).alias("kept"), "text")
    found = map_column(whole, "text", "parts array<struct<kind int, start int, end int, scope int>>", parts, keep=("kept",))
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    linked = linked_parts(stored.select("row", F.inline("parts")))
    weak = linked.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("weak"))
    strong = F.transform(F.filter("parts", lambda p: p["kind"] < 3), lambda p: F.struct(p["start"], p["kind"], p["end"]))
    spans = F.array_sort(F.concat(strong, F.coalesce("weak", F.array().cast("array<struct<start int, kind int, end int>>"))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return stored.join(weak, "row", "left").select("kept.*", named.alias("spans"))
