"""Typed scans of the raw marketplace tables.

A raw table is an unordered bag of rows with a declared schema: every column nullable, no key
enforced, values kept exactly as stored (no trimming, case folding, Unicode normalisation,
deduplication or NULL replacement).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veiled_orders.schemas import RAW_LAYER_TABLES, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def conform_to_schema(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and project it to that column order.

    Missing columns and wrong types always fail. With ``strict`` an undeclared extra column fails
    too; otherwise extra columns are dropped. Nothing is cast: a wrong type is malformed input.
    """
    declared = RAW_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extras = sorted(set(actual) - set(declared.fieldNames()))
    if strict and extras:
        problems.append(f"undeclared columns {', '.join(extras)}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_raw_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table stored at ``path`` and check it against its declared schema.

    The file's own schema is compared rather than imposed, so a column stored with another
    type fails here instead of being silently reinterpreted. Column pruning and filter
    pushdown still reach the scan, since the check only inspects metadata.
    """
    df = spark.read.format(fmt).load(path)
    return conform_to_schema(df, table)


def from_rows(spark: SparkSession, rows: Iterable[Sequence[object]], table: str) -> DataFrame:
    """A small frame of literal rows with the declared schema of ``table`` (for samples and tests)."""
    return spark.createDataFrame(list(rows), RAW_SCHEMAS[table])


class RawLayer(Mapping[str, DataFrame]):
    """Name -> DataFrame of the raw tables, read lazily from one folder of ``<name>.parquet`` files.

    The jobs that store a layer name its tables without a ``suffix``.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[str] | None = None, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix
        self._names = tuple(tables) if tables is not None else RAW_LAYER_TABLES + ("role_grants",)
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}{self.suffix}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_raw_table(self.spark, self.path(name), name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_raw_layer(spark: SparkSession, root: str, tables: Iterable[str] = RAW_LAYER_TABLES) -> dict[str, DataFrame]:
    """Read and check every listed table; any mismatch fails before anything is returned."""
    layer = RawLayer(spark, root, tables)
    return {name: layer[name] for name in layer}


def register_layer(frames: Mapping[str, DataFrame], prefix: str) -> list[str]:
    """Reset the namespace ``<prefix>_*``: views ``<prefix>_<name>`` are replaced for every frame
    and earlier views of that namespace not in ``frames`` are dropped, so SQL text sees exactly
    this layer."""
    if frames:
        spark = next(iter(frames.values())).sparkSession
        wanted = {f"{prefix}_{name}" for name in frames}
        for table in spark.catalog.listTables():
            if table.isTemporary and table.name.startswith(prefix + "_") and table.name not in wanted:
                spark.catalog.dropTempView(table.name)
    names = []
    for name, df in frames.items():
        view = f"{prefix}_{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


#: Stands for a missing value while CSV is read: noncharacters, which no text may hold.
_MISSING = "\uffff\uffff"
_WHOLE = "^[+-]?[0-9]+$"
_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def _typed(field: T.StructField, table: str) -> Column:
    """A column read as text, in its declared type; a value that doesn't fit it fails the job.

    Nothing is rounded or cut off to fit. The error names the column, not the value, which may be
    personal data.
    """
    text, kind = F.col(field.name), field.dataType
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        whole_digits = kind.precision - kind.scale
        fits = value == text.try_cast(T.DecimalType(38, 38 - whole_digits))
    else:
        fits = value.isNotNull() & text.rlike(_TIME if isinstance(kind, T.TimestampNTZType) else _WHOLE)
    unfit = F.raise_error(F.lit(f"table {table}: a value of {field.name} is no {kind.simpleString()}")).cast(kind)
    return F.when(text.isNull() | F.coalesce(fits, F.lit(False)), value).otherwise(unfit).alias(field.name)


def ingest_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV export of a raw table in its declared types; any malformed row fails the job.

    Exports have a header with the declared columns in order, commas between fields, and quotes around
    text that holds commas, quotes (doubled) or line breaks. A quoted empty field is the empty string
    and an unquoted one is NULL. Text is kept exactly, CR LF included. A row with too few or too many
    fields, or a value that doesn't fit its type, is malformed.

    Text may hold line breaks, so Spark reads each file in one piece: large tables should come as a
    folder of many files.
    """
    schema = RAW_SCHEMAS[table]
    fields = (
        spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in schema.names]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", _MISSING)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return fields.select(*[_typed(field, table) for field in schema])
