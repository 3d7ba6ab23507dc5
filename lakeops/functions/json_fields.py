"""Strict, typed access to fields of JSON text.

Payloads are parsed once into a VARIANT, which keeps each value's JSON type, so a
field can be accepted only when its JSON type fits the declared column: a quoted
``"5"`` or a ``5.0`` is not an integer, a number is not a string.  Malformed text,
JSON ``null`` and values that are not objects give NULL rather than errors.
Everything stays in JVM expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names schema_of_variant reports for JSON numbers without and with a fraction.
INTEGER_KIND = "BIGINT"
FRACTION_KINDS = ("DOUBLE", "FLOAT")


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one well-formed JSON object, else NULL.

    White space around the object is allowed.  Binary input that is not UTF-8 gives NULL.
    """
    s = text.cast("string")
    # Valid JSON whose first non-blank character is '{' is an object; checking the
    # text is far cheaper than describing the parsed value.
    return F.when(F.is_valid_utf8(s) & s.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(s))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field(obj: Column, name: str) -> Column:
    """The raw VARIANT value of one field, matched by exact name."""
    return F.variant_get(obj, _path(name), "variant")


def kind(value: Column) -> Column:
    """JSON type of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), OBJECT<..>, VOID for null."""
    return F.schema_of_variant(value)


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, unescaped and untrimmed; otherwise NULL."""
    return F.when(kind(value) == "STRING", F.variant_get(value, "$", "string"))


def as_bigint(value: Column) -> Column:
    """The value when it is a JSON integer that fits in 64 bits; otherwise NULL."""
    return F.when(kind(value) == INTEGER_KIND, F.variant_get(value, "$", "bigint"))


def as_int(value: Column) -> Column:
    """The value when it is a JSON integer that fits in 32 bits; otherwise NULL."""
    return F.when(kind(value) == INTEGER_KIND, F.try_variant_get(value, "$", "int"))


def as_double(value: Column) -> Column:
    """The value when it is any JSON number; otherwise NULL."""
    k = kind(value)
    is_number = (k == INTEGER_KIND) | k.isin(*FRACTION_KINDS) | k.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def is_present(value: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return value.isNotNull() & (kind(value) != "VOID")


def string_field(obj: Column, name: str) -> Column:
    return as_string(field(obj, name))


def bigint_field(obj: Column, name: str) -> Column:
    return as_bigint(field(obj, name))


def int_field(obj: Column, name: str) -> Column:
    return as_int(field(obj, name))


def double_field(obj: Column, name: str) -> Column:
    return as_double(field(obj, name))


TYPED_ACCESS = {"string": as_string, "bigint": as_bigint, "int": as_int, "double": as_double}


def typed_fields(obj: Column, spec: list[tuple[str, str]]) -> list[Column]:
    """One column per ``(name, type)``: the field when its JSON type fits, else NULL."""
    return [TYPED_ACCESS[t](field(obj, name)).alias(name) for name, t in spec]


def object_map(obj: Column) -> Column:
    """The object as ``map<string, variant>``, for name-insensitive field handling."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


def field_ignoring_case(members: Column, name: str) -> Column:
    """The VARIANT of the first member whose name equals ``name`` in any letter case."""
    wanted = name.lower()
    matching = F.map_filter(members, lambda k, v: F.lower(k) == F.lit(wanted))
    return F.get(F.map_values(matching), 0)


def has_other_fields(members: Column, known: list[str]) -> Column:
    """True when the object has a member whose lower-cased name is not in ``known``."""
    allowed = F.array(*[F.lit(n.lower()) for n in known])
    return F.exists(F.map_keys(members), lambda k: ~F.array_contains(allowed, F.lower(k)))


def with_parsed_object(df: DataFrame, text_col: str, out_col: str = "_obj") -> DataFrame:
    """``df`` plus ``out_col``: the text parsed as a JSON object (or NULL).

    Of a repeated field name the last value counts; the session is set to accept such objects.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(out_col, parse_object(F.col(text_col)))


def fields_once(df: DataFrame, fields: list[Column], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``fields`` (aliased columns), each computed exactly once per row.

    The fields are produced by a one-row generator.  A later filter on a field (an
    allow-list on the item, say) then cannot be pushed below the field extraction by
    the optimizer, which would otherwise inline the JSON access into the filter and
    evaluate it twice per row.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
