"""Typing, validating and schema-checking raw JSON change records for the inventory table.

A record is one JSON object per row.  ``typed_records`` reads the declared fields by
exact name and keeps a value only when its JSON type fits; the checks below report,
per record or per batch, what a strict table would refuse.  All of it is column
expressions over one parse of each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.functions import json_fields as J

# The inventory table's declared fields and their JSON types.
INVENTORY_FIELDS = [("ItemId", "bigint"), ("ItemName", "string"), ("NumberSold", "int")]
KNOWN_NAMES = [name for name, _ in INVENTORY_FIELDS]


def parsed(records: DataFrame, text_col: str = "record") -> DataFrame:
    """Records with ``_obj`` (the JSON object or NULL) and ``_members`` (name to value map)."""
    obj = J.with_parsed_object(records, text_col)
    return J.fields_once(obj, [F.col("_obj").alias("_obj"), J.object_map(F.col("_obj")).alias("_members")],
                         keep=records.columns)


def typed_records(records: DataFrame, keep: list[str] = (), text_col: str = "record") -> DataFrame:
    """One row per well-formed record: declared fields by exact name, NULL where the type differs."""
    p = parsed(records, text_col).filter(F.col("_obj").isNotNull())
    return p.select(*keep, *J.typed_fields(F.col("_obj"), INVENTORY_FIELDS))


def _value_fits(value: Column, type_name: str) -> Column:
    """True when the value is missing, JSON null, or of the declared JSON type."""
    typed = J.TYPED_ACCESS[type_name](value)
    return ~J.is_present(value) | typed.isNotNull()


def type_error(members: Column) -> Column:
    """True when a declared field (any letter case) holds a value of another JSON type."""
    fits = F.lit(True)
    for name, type_name in INVENTORY_FIELDS:
        fits = fits & _value_fits(J.field_ignoring_case(members, name), type_name)
    return ~fits


def unknown_field(members: Column) -> Column:
    """True when the record has a field other than the declared ones (compared ignoring case)."""
    return J.has_other_fields(members, KNOWN_NAMES)


def fields_ignoring_case(members: Column) -> list[Column]:
    """Declared fields matched in any letter case, typed; NULL where missing or mistyped."""
    return [J.TYPED_ACCESS[t](J.field_ignoring_case(members, name)).alias(name) for name, t in INVENTORY_FIELDS]


def validation_reason(obj: Column, members: Column) -> Column:
    """First failing check of one record, NULL when it passes.

    In order: 'malformed' (not a JSON object), 'unknown_field', 'missing_key' (ItemId
    missing or null), 'bad_type' (ItemId not an integer, ItemName not a string, or
    NumberSold neither absent, null nor a 32-bit integer).
    """
    item_id = J.field_ignoring_case(members, "ItemId")
    name = J.field_ignoring_case(members, "ItemName")
    sold = J.field_ignoring_case(members, "NumberSold")
    bad_type = (J.as_bigint(item_id).isNull() | J.as_string(name).isNull()
                | ~_value_fits(sold, "int"))
    return (F.when(obj.isNull(), "malformed")
             .when(unknown_field(members), "unknown_field")
             .when(~J.is_present(item_id), "missing_key")
             .when(bad_type, "bad_type"))


def batch_type_report(records: DataFrame) -> DataFrame:
    """Per batch: record count, records refused for type errors (malformed included), acceptance."""
    p = parsed(records)
    err = F.col("_obj").isNull() | type_error(F.col("_members"))
    return (p.groupBy("batch_no").agg(F.count(F.lit(1)).alias("records"),
                                      F.count(F.when(err, 1)).alias("type_errors"))
             .withColumn("accepted", F.col("type_errors") == 0))


def batch_column_report(records: DataFrame) -> DataFrame:
    """Per batch: record count, well-formed records with unknown fields, malformed records, acceptance."""
    p = parsed(records)
    ok = F.col("_obj").isNotNull()
    return (p.groupBy("batch_no").agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(ok & unknown_field(F.col("_members")), 1)).alias("unknown_field_records"),
                F.count(F.when(~ok, 1)).alias("malformed"))
             .withColumn("accepted", F.col("unknown_field_records") == 0))


def extra_field_types(records: DataFrame, known: list[str], arrival: list[str]) -> list[tuple[str, str]]:
    """Fields beyond ``known``, in order of first arrival, with an inferred type.  Letter case makes no difference.

    All integers give bigint, any fraction gives double, no numbers give string.  The
    names are aggregated on the executors; only the small result reaches the driver.
    """
    p = parsed(records).filter(F.col("_obj").isNotNull())
    known_lower = F.array(*[F.lit(k.lower()) for k in known])
    members = p.select(F.struct(*arrival).alias("_arrival"),
                       F.explode(F.map_entries(F.col("_members"))).alias("m"))
    kinds = (members.filter(~F.array_contains(known_lower, F.lower(F.col("m.key"))))
             .select("_arrival", F.col("m.key").alias("name"), J.kind(F.col("m.value")).alias("kind"))
             .groupBy(F.lower("name").alias("lname")).agg(
                 F.max(F.when(F.col("kind") == J.INTEGER_KIND, 1).otherwise(0)).alias("ints"),
                 F.max(F.when(F.col("kind").isin(*J.FRACTION_KINDS) | F.col("kind").startswith("DECIMAL"), 1)
                       .otherwise(0)).alias("fractions"),
                 F.min(F.struct("_arrival", "name")).alias("first"))
             .collect())
    out = []
    for row in sorted(kinds, key=lambda r: (tuple(r["first"]["_arrival"]), r["first"]["name"])):
        t = "double" if row["fractions"] else "bigint" if row["ints"] else "string"
        out.append((row["first"]["name"], t))
    return out


def inferred_fields(records: DataFrame, arrival: list[str]) -> list[tuple[str, str]]:
    """Every field name of the records (names equal ignoring case merged, first spelling kept),
    in order of first arrival, with a type inferred from its JSON values.

    Integers only give bigint, numbers with fractions give double, booleans give
    boolean and anything else gives string.
    """
    p = parsed(records).filter(F.col("_obj").isNotNull())
    members = p.select(F.struct(*arrival).alias("_arrival"),
                       F.explode(F.map_entries(F.col("_members"))).alias("m"))
    k = J.kind(F.col("m.value"))
    stats = (members.select("_arrival", F.col("m.key").alias("name"), k.alias("kind"))
             .filter(F.col("kind") != "VOID")
             .groupBy(F.lower("name").alias("lname")).agg(
                 F.min(F.struct("_arrival", "name")).alias("first"),
                 F.max(F.when(F.col("kind") == J.INTEGER_KIND, 1).otherwise(0)).alias("ints"),
                 F.max(F.when(F.col("kind").isin(*J.FRACTION_KINDS) | F.col("kind").startswith("DECIMAL"), 1)
                       .otherwise(0)).alias("fractions"),
                 F.max(F.when(F.col("kind") == "BOOLEAN", 1).otherwise(0)).alias("bools"),
                 F.max(F.when(~(F.col("kind").isin(J.INTEGER_KIND, "BOOLEAN", *J.FRACTION_KINDS)
                                | F.col("kind").startswith("DECIMAL")), 1).otherwise(0)).alias("others"))
             .collect())
    out = []
    for row in sorted(stats, key=lambda r: (tuple(r["first"]["_arrival"]), r["first"]["name"])):
        if row["others"] or (row["bools"] and (row["ints"] or row["fractions"])):
            t = "string"
        elif row["bools"]:
            t = "boolean"
        else:
            t = "double" if row["fractions"] else "bigint"
        out.append((row["first"]["name"], t))
    return out


def as_inferred(value: Column, type_name: str) -> Column:
    """A VARIANT value read as an inferred column type; strings take any value's JSON text."""
    if type_name == "string":
        return F.when(J.kind(value) == "STRING", F.variant_get(value, "$", "string")).otherwise(
            F.when(J.is_present(value), F.to_json(value)))
    if type_name == "boolean":
        return F.when(J.kind(value) == "BOOLEAN", F.variant_get(value, "$", "boolean"))
    return J.TYPED_ACCESS[type_name](value)
