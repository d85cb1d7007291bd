"""Decoding JSON message payloads.

Each payload is parsed once with ``from_json``, which also tells records that
are null, malformed, or valid JSON but not an object (an array, a string,
``null``).  Text fields are read as strings: a JSON number becomes its decimal
text.  An object that repeats a field counts with its last value.  Fields whose JSON type
matters (a check that a value is a JSON string, or an integer) are read as
VARIANT, which keeps the type next to the value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType, VariantType

PARSED = "_msg"

# Fields of the message shapes found on the topics.
RAW_FIELDS = ("author_id", "created_at", "text")
TYPED_FIELDS = ("tweet_id", "text", "author_id", "created_at")
ENRICHED_FIELDS = ("author_id", "created_at", "text", "text_length", "processed_at", "company", "priority")


def payload_schema(fields: Iterable[str], typed: Iterable[str] = ()) -> StructType:
    typed = set(typed)
    return StructType([StructField(f, VariantType() if f in typed else StringType()) for f in fields])


def parse_object(payload: str, as_type: DataType) -> Column:
    """An array with the payload as ``as_type``, or with null if it is not one whole JSON object.

    ``from_json`` ignores what follows the first value, so a payload is read as
    the first of two items of a list: only one whole value leaves the list with two.
    """
    pair = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit(",{}]")), ArrayType(as_type),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.transform(F.array(pair), lambda items: F.when(F.size(items) == 2, F.get(items, F.lit(0))))


def parse_payload(df: DataFrame, fields: Iterable[str], typed: Iterable[str] = (),
                  payload: str = "payload") -> DataFrame:
    """Add the parsed struct ``_msg`` and a ``decodable`` flag; keep every row.

    Exploding the single result keeps the optimizer from copying the parser
    into every later filter and projection.
    """
    parsed = parse_object(payload, payload_schema(fields, typed))
    return df.select("*", F.explode_outer(parsed).alias(PARSED)).withColumn("decodable", F.col(PARSED).isNotNull())


def payload_fields(df: DataFrame, keep: Iterable[str], payload: str = "payload") -> DataFrame:
    """One row per top-level field of each payload: ``keep`` columns, ``field`` and ``json_type``.

    A repeated field counts once.  A null payload gives one row with type
    ``tombstone``, one that is no JSON object a row with type ``unreadable``,
    both with a null field; an empty object gives none.
    """
    held = df.select(*keep, payload, F.explode_outer(parse_object(payload, MapType(StringType(), VariantType()))).alias("held"))
    names = F.map_keys("held")
    fields = F.filter(F.arrays_zip(names.alias("field"), F.map_values("held").alias("value")),
                      lambda item, i: F.array_position(names, item["field"]) == i + 1)
    missing = F.when(F.col(payload).isNull(), "tombstone").otherwise("unreadable")
    listed = F.when(F.col("held").isNull(), F.array(F.struct(F.lit(None).cast("string").alias("field"), missing.alias("json_type")))).otherwise(
        F.transform(fields, lambda item: F.struct(item["field"].alias("field"), json_type(item["value"]).alias("json_type"))))
    return held.select(*keep, F.explode(listed).alias("found")).select(*keep, "found.*")


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array`` for a VARIANT."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "OBJECT", "object")
             .when(kind == "ARRAY", "array").when(value.isNull() | (kind == "VOID"), "null").otherwise("number"))


def decode_payload(df: DataFrame, fields: Iterable[str], typed: Iterable[str] = (),
                   keep: Iterable[str] = ("record_id",), payload: str = "payload") -> DataFrame:
    """Decoded records only: ``keep`` columns, then one column per field.

    Typed fields come out twice: as text under their name and as their JSON
    type under ``<name>_type`` (``STRING``, ``BIGINT``, ``BOOLEAN``, ``VOID``
    for JSON null, ...; null when absent).
    """
    fields = list(fields)
    typed = list(typed)
    parsed = parse_payload(df.where(F.col(payload).isNotNull()), fields, typed, payload).where("decodable")
    cols = [F.col(c) for c in keep]
    for f in fields:
        value = F.col(f"{PARSED}.{f}")
        if f in typed:
            cols += [value.cast("string").alias(f), F.schema_of_variant(value).alias(f"{f}_type")]
        else:
            cols.append(value.alias(f))
    return parsed.select(*cols)


def strict_payload(df: DataFrame, fields: Iterable[str], keep: Iterable[str] = ("record_id",),
                   payload: str = "payload") -> DataFrame:
    """Decoded records, failing the query on the first undecodable payload.

    Null payloads are skipped; any other payload that is not a JSON object
    raises an error when the rows are computed.
    """
    fields = list(fields)
    parsed = parse_payload(df, fields, (), payload).where(F.col(payload).isNotNull())
    guard = (F.when(F.col("decodable"), F.lit(True))
              .otherwise(F.raise_error(F.concat(F.lit("malformed payload: "), F.substring(F.col(payload), 1, 200)))))
    cols = [F.col(c) for c in keep] + [F.col(f"{PARSED}.{f}").alias(f) for f in fields]
    return parsed.where(guard).select(*cols)


def json_falsy(text: Column, json_type: Column) -> Column:
    """True for an absent field or a JSON value that counts as empty.

    Empty means: null, the empty string, ``false`` or a zero number.  Blank
    strings, arrays and objects are not empty.
    """
    numeric = json_type.startswith("DECIMAL") | json_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (text.isNull()
            | (json_type == "VOID")
            | ((json_type == "STRING") & (text == ""))
            | ((json_type == "BOOLEAN") & (text == "false"))
            | (numeric & (text.try_cast("double") == 0)))
