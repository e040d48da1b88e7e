"""Table-level operators of the count job: projection, grouped count, schema profile and preview."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.json import get


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns and every row; an unknown name fails at analysis, before any row is read."""
    return df.select(*cols)


def group_count(df: DataFrame, *keys: str, out: str = "count") -> DataFrame:
    """Rows per key value. Null and absent keys form one null group; keys compare exactly.

    Counts rows, not non-null values. Spark aggregates partially on the map side, so a hot key costs
    one row per task in the shuffle.
    """
    if not keys:
        raise ValueError("group_count needs at least one key")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def leaf_fields(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Leaves of a schema, walking structs; arrays and maps are leaves."""
    leaves: list[tuple[tuple[str, ...], T.DataType]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            leaves.extend(leaf_fields(field.dataType, path))
        else:
            leaves.append((path, field.dataType))
    return leaves


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per leaf field: ``(path, data_type, non_null)`` in a single aggregate pass.

    ``path`` is dotted, ``data_type`` the Spark simple string and ``non_null`` the number of rows where
    the value is present and not null.
    """
    leaves = leaf_fields(df.schema)
    if not leaves:
        spark = df.sparkSession
        return spark.createDataFrame([], "path string, data_type string, non_null bigint")
    counts = [F.count(F.col(".".join(_quote(p) for p in path))).alias(f"c{i}") for i, (path, _) in enumerate(leaves)]
    agg = df.agg(*counts)
    rows = [
        F.struct(F.lit(".".join(path)).alias("path"), F.lit(dtype.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
        for i, (path, dtype) in enumerate(leaves)
    ]
    return agg.select(F.inline(F.array(*rows)))


_OBJECT = re.compile(r"OBJECT<(.*)>", re.DOTALL)
_ARRAY = re.compile(r"ARRAY<(.*)>", re.DOTALL)


def _parts(text: str) -> list[str]:
    """The fields of a variant schema, split at the commas outside brackets and quoted names."""
    parts, depth, quoted, start = [], 0, False, 0
    for i, c in enumerate(text):
        if c == "`":
            quoted = not quoted
        elif not quoted and c in "<(":
            depth += 1
        elif not quoted and c in ">)":
            depth -= 1
        elif not quoted and not depth and c == ",":
            parts.append(text[start:i])
            start = i + 1
    return [*parts, text[start:]] if text else []


def _field_name(field: str) -> tuple[str, str]:
    """``(name, schema)`` of one field; names that are no plain words stand in backticks."""
    field = field.strip()
    if field.startswith("`"):
        end = field.index("`: ", 1)
        return field[1:end].replace("``", "`"), field[end + 3 :]
    name, _, rest = field.partition(": ")
    return name, rest


def json_type(schema: str) -> T.DataType:
    """The column type of JSON values that share the variant ``schema``: whole numbers are bigint (a wide
    decimal beyond its range), fractions double, mixed and always-null values string."""
    schema = schema.strip()
    if found := _OBJECT.fullmatch(schema):
        fields = sorted(map(_field_name, _parts(found[1])))
        return T.StructType([T.StructField(name, json_type(inner)) for name, inner in fields])
    if found := _ARRAY.fullmatch(schema):
        return T.ArrayType(json_type(found[1]))
    if schema.startswith("DECIMAL"):
        digits, scale = map(int, schema[8:-1].split(","))
        # A fraction such as 3.0 also has scale 0, but no more digits than a bigint holds.
        return T.DecimalType(digits, 0) if scale == 0 and digits > 18 else T.DoubleType()
    return {"BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType()}.get(schema, T.StringType())


def profile_json_records(records: DataFrame, record: str = "rec") -> DataFrame:
    """``(path, data_type, non_null)`` per leaf field of a column of variant records.

    One aggregate merges the schemas of all records, a second one counts every leaf; nothing is written out.
    Field names match case-sensitively and structs sort them. Records that are no objects have no fields.
    """
    objects = records.where(F.schema_of_variant(F.col(record)).startswith("OBJECT"))
    schema = json_type(objects.agg(F.schema_of_variant_agg(F.col(record))).first()[0] or "OBJECT<>")
    leaves = leaf_fields(schema) if isinstance(schema, T.StructType) else []
    if not leaves:
        return records.sparkSession.createDataFrame([], "path string, data_type string, non_null bigint")

    def present(path: tuple[str, ...]) -> Column:
        kind = F.schema_of_variant(get(F.col(record), *path))
        return F.count(F.when(kind != "VOID", 1))

    counts = objects.agg(*(present(path).alias(f"c{i}") for i, (path, _) in enumerate(leaves)))
    rows = [F.struct(F.lit(".".join(path)).alias("path"), F.lit(kind.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null")) for i, (path, kind) in enumerate(leaves)]
    return counts.select(F.inline(F.array(*rows)))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows as a DataFrame instead of printed text; ``order_by`` makes them repeatable.

    With an order, Spark plans a top-k (TakeOrderedAndProject): each task keeps ``n`` rows, so no full
    sort or shuffle of the input happens.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
