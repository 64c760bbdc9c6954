"""Typed access to untrusted JSON. Accessors return null when a value cannot be converted.

Documents are stored as variants, whose paths are case-sensitive: exchanges send keys such as
``b`` and ``B`` in the same object, which a struct schema cannot distinguish.
"""

import secrets
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.amounts import (
    AMOUNT_TYPE,
    is_finite,
    parse_amount,
    parse_integer,
    zero_amount,
)
from tickloom.functions.columns import ColumnOrName, as_column, evaluate_once
from tickloom.functions.json_simplify import simplify
from tickloom.session import ship_package

# Spark traverses variants recursively, so a few hundred levels of nesting crash the executor.
# Deeper documents are simplified to this depth before being parsed as variants.
VARIANT_DEPTH = 128

# Generated randomly per process so that input text cannot spoof it.
_END_SENTINEL = secrets.token_hex(12)
_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"
_NON_BRACKET_PATTERN = r'"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++'

# Falsy JSON values, as serialized by Spark.
_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def with_parsed_json(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse JSON text into a ``document`` variant column for use with ``JsonObject``.

    Any valid object is parsed, regardless of nesting depth, numeric range or duplicate keys.
    Spark's native parser handles nearly all rows. Only texts that it cannot parse but that look
    like objects fall back to a Python UDF, whose output is kept in the ``simplified`` column.
    """
    ship_package(df.sparkSession)
    text = as_column(text)
    fallback_text = F.when(
        F.col("document").isNull() & text.rlike(_OBJECT_PATTERN), text
    )
    return (
        df.withColumn(
            "document", evaluate_once(F.when(_is_shallow(text), _parse(text)))
        )
        .withColumn("simplified", _simplify_json(fallback_text, VARIANT_DEPTH))
        .withColumn(
            "document",
            evaluate_once(F.coalesce("document", _parse(F.col("simplified")))),
        )
    )


def parsed_text(text: ColumnOrName) -> Column:
    """Return the text that ``with_parsed_json`` actually parsed, simplified or original."""
    return F.coalesce("simplified", text)


def extract_raw_member(text: Column, name: str) -> Column:
    """Extract the raw text of a top-level object or array member, regardless of its depth."""
    return F.get_json_object(_simplify_json(text, 1), f"$.{name}")


def _parse(text: Column) -> Column:
    """Parse JSON with an end sentinel to detect trailing content, which Spark would ignore."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _simplify_json(text: Column, depth: int) -> Column:
    def simplify_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [raw and simplify(raw, depth) for raw in texts.to_pylist()], texts.type
        )

    return F.arrow_udf(simplify_batch, "string")(F.make_valid_utf8(text))


def _is_shallow(text: ColumnOrName) -> Column:
    """Check that nesting is within ``VARIANT_DEPTH``. Cheap checks short-circuit most rows."""
    brackets = F.translate(
        F.regexp_replace(text, _NON_BRACKET_PATTERN, ""), "[{]}", "<<>>"
    )
    return (
        (F.octet_length(text) <= 2 * VARIANT_DEPTH)
        | (F.regexp_count(text, F.lit(r"[\[{]")) <= VARIANT_DEPTH)
        | brackets.rlike("^" + "(?:<" * VARIANT_DEPTH + ">)*+" * VARIANT_DEPTH + "$")
    )


@dataclass(frozen=True)
class JsonObject:
    """A path to an object in a column of parsed documents; defaults to the document root.

    Members are read by their full path, because extracting a nested object would re-encode it.
    """

    column: str
    path: str = "$[0]"

    def is_whole(self) -> Column:
        """Check that the text was a single JSON value with no trailing content."""
        return F.try_variant_get(self.column, "$[1]", "string").eqNullSafe(
            _END_SENTINEL
        )

    def exists(self) -> Column:
        """Check for an object at this path. Only objects cast to a struct, whatever its fields."""
        return self._get("struct<any:variant>").isNotNull()

    def child(self, name: str) -> "JsonObject":
        """Return an accessor for a direct member."""
        return JsonObject(self.column, f"{self.path}.{name}")

    def member(self, name: str) -> Column:
        """Return a direct member as a variant: SQL null if missing, variant null for JSON null."""
        return self.child(name)._get("variant")

    def member_text(self, name: str) -> Column:
        """Return a direct member as text, with strings unquoted; null if missing or JSON null."""
        return self.child(name)._get("string")

    def members(self) -> Column:
        """Return all direct members as a map from name to variant."""
        return self._get("map<string,variant>")

    def text(self) -> Column:
        """Return the object as JSON text."""
        return self._get("string")

    def _get(self, target_type: str) -> Column:
        return F.try_variant_get(self.column, self.path, target_type)


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(_is_numeric_type(variant_type), "number")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
    )


def as_string(value: Column) -> Column:
    """Return the value if it is a string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value if it is ``true`` or ``false``."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column, *, quoted: bool = False) -> Column:
    """Return the value if it is a 64-bit integer; ``quoted`` also accepts integer strings."""
    variant_type = F.schema_of_variant(value)
    unquoted = F.when(variant_type == "BIGINT", value.try_cast("bigint"))
    return (
        unquoted.when(variant_type == "STRING", parse_integer(value.cast("string")))
        if quoted
        else unquoted
    )


def as_finite_double(value: Column) -> Column:
    """Return the value if it is an unquoted number within the range of a double."""
    number = value.try_cast("double")
    return F.when(
        _is_numeric_type(F.schema_of_variant(value)) & is_finite(number), number
    )


def as_amount(value: Column, reparsed: Column, *, quoted: bool = False) -> Column:
    """Return the number as written, rounded half up to 18 places; ``quoted`` also accepts strings.

    Variants store numbers with an exponent or more than 38 digits as doubles. Only those rows
    use ``reparsed``, from ``reread_amount``, to recover the exact digits from the original text.
    """
    variant_type = F.schema_of_variant(value)
    magnitude = F.abs(value.try_cast("double"))
    return (
        F.when(
            variant_type == "STRING",
            parse_amount(value.cast("string")) if quoted else None,
        )
        .when(
            variant_type == "DOUBLE",
            F.when(magnitude < 1e-20, zero_amount()).when(magnitude < 1e21, reparsed),
        )
        .when(_is_numeric_type(variant_type), value.try_cast(AMOUNT_TYPE))
    )


def reread_amount(text: ColumnOrName, *path: str) -> Column:
    """Reparse JSON text to read the number at ``path`` directly as ``AMOUNT_TYPE``."""
    schema = AMOUNT_TYPE
    for name in reversed(path):
        schema = f"struct<`{name}`:{schema}>"
    value = F.from_json(text, schema)
    for name in path:
        value = value[name]
    return value


def is_truthy(value: Column) -> Column:
    """Return false for a missing member, null, false, zero or an empty value; otherwise true."""
    return F.coalesce(~F.to_json(value).isin(*_FALSY_VALUES), F.lit(False))


def _is_numeric_type(variant_type: Column) -> Column:
    return F.substring_index(variant_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
