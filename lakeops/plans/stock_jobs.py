"""Jobs on the stationery inventory table: create, append, overwrite, update, delete,
merges, versions, schema checks and SQL access.

Inputs are ``stock_items`` (the current rows) and ``inventory_batches`` (raw JSON
change records in numbered batches).  Each job stores what it changes in a versioned
table under a fresh work folder and returns the stored state read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.functions import json_fields as J
from lakeops.operators import mutate as M
from lakeops.operators import records as RC
from lakeops.operators.relational import sort_with_position, union_by_name
from lakeops.session import new_work_dir
from lakeops.sources.schemas import declared
from lakeops.sources.tables import partitioned_write, read_input, sql_over_view
from lakeops.sources.versioned import VersionedTable

INVENTORY_SCHEMA = declared("ItemId bigint, ItemName string, NumberSold int")
INVENTORY_COLS = INVENTORY_SCHEMA.fieldNames()
KEY = ["ItemId"]
PEN = "Pen"


def _stock(spark, data_dir) -> DataFrame:
    return read_input(spark, data_dir, "stock_items").select(*INVENTORY_COLS)


def _batches(spark, data_dir) -> DataFrame:
    return read_input(spark, data_dir, "inventory_batches")


def typed_batch(spark: SparkSession, data_dir: str, batch_no: int | None = None,
                keep: list[str] = ()) -> DataFrame:
    """Typed records of one batch (all batches when ``batch_no`` is None)."""
    b = _batches(spark, data_dir)
    if batch_no is not None:
        b = b.filter(F.col("batch_no") == batch_no)
    return RC.typed_records(b, keep=list(keep))


def _one_per_item(typed: DataFrame) -> DataFrame:
    """Merge source: per non-NULL ItemId the record with the greatest record_id; NULL ids kept."""
    return M.latest_per_key(typed, KEY, [F.col("record_id").desc()])


def _table(spark, name) -> VersionedTable:
    return VersionedTable(spark, new_work_dir(spark, name), INVENTORY_SCHEMA)


def _pen_update(state: DataFrame, name: str = PEN, amount: int = 1) -> DataFrame:
    return M.update_where(state, F.col("ItemName") == name,
                          {"NumberSold": (F.col("NumberSold") - amount).cast("int")})


def _pen_delete(state: DataFrame, name: str = PEN) -> DataFrame:
    return M.delete_where(state, F.col("ItemName") == name)


def _upsert(state: DataFrame, source: DataFrame) -> DataFrame:
    return M.merge_upsert(state, _one_per_item(source).select(*INVENTORY_COLS), KEY,
                          update=["ItemName", "NumberSold"])


def _typed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of all batches, parsed once and stored by batch."""
    path = new_work_dir(spark, "inventory-typed")
    typed = typed_batch(spark, data_dir, keep=["record_id", "batch_no"])
    partitioned_write(typed, path, ["batch_no"])
    return spark.read.schema(typed.schema).parquet(path)


# ------------------------------------------------------------------ single operations

def create_inventory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the inventory table from stock_items, replacing anything at the location."""
    t = _table(spark, "inventory-create")
    t.commit(_stock(spark, data_dir), "create")
    return t.current()


def append_rows(spark: SparkSession, data_dir: str, batch_no: int = 1) -> DataFrame:
    """Append one batch's typed records with no key check."""
    t = _table(spark, "inventory-append")
    t.commit(_stock(spark, data_dir), "create")
    t.append(typed_batch(spark, data_dir, batch_no).select(*INVENTORY_COLS))
    return t.current()


def overwrite_table(spark: SparkSession, data_dir: str, batch_no: int = 2) -> DataFrame:
    """Replace every row with one batch's typed records."""
    t = _table(spark, "inventory-overwrite")
    t.commit(_stock(spark, data_dir), "create")
    t.commit(typed_batch(spark, data_dir, batch_no).select(*INVENTORY_COLS), "overwrite")
    return t.current()


def update_where(spark: SparkSession, data_dir: str, name: str = PEN, amount: int = 1) -> DataFrame:
    """Decrease NumberSold by ``amount`` where ItemName equals ``name`` exactly."""
    t = _table(spark, "inventory-update")
    t.commit(_stock(spark, data_dir), "create")
    t.commit(_pen_update(t.current(), name, amount), "update")
    return t.current()


def delete_where(spark: SparkSession, data_dir: str, name: str = PEN) -> DataFrame:
    """Remove rows whose ItemName equals ``name`` exactly; NULL names stay."""
    t = _table(spark, "inventory-delete")
    t.commit(_stock(spark, data_dir), "create")
    t.commit(_pen_delete(t.current(), name), "delete")
    return t.current()


def merge_upsert(spark: SparkSession, data_dir: str, batch_no: int = 3) -> DataFrame:
    """Merge one batch on ItemId: matched rows take name and sold, the rest is inserted."""
    t = _table(spark, "inventory-merge")
    t.commit(_stock(spark, data_dir), "create")
    t.commit(_upsert(t.current(), typed_batch(spark, data_dir, batch_no, keep=["record_id"])), "merge")
    return t.current()


def merge_update_changed(spark: SparkSession, data_dir: str, batch_no: int = 4) -> DataFrame:
    """Rewrite matched rows only where NumberSold differs (NULL-safe); flag rewritten rows."""
    source = _one_per_item(typed_batch(spark, data_dir, batch_no, keep=["record_id"]))
    source = source.filter(F.col("ItemId").isNotNull()).select(*INVENTORY_COLS)
    changed = ~F.col("_t_NumberSold").eqNullSafe(F.col("_s_NumberSold"))
    out = M.merge_update_changed(_stock(spark, data_dir), source, KEY, changed, ["ItemName", "NumberSold"],
                                 flag="changed")
    t = _table(spark, "inventory-merge-update")
    t.commit(_stock(spark, data_dir), "create")
    t.commit(out.select(*INVENTORY_COLS), "merge")
    return out


def merge_insert_missing(spark: SparkSession, data_dir: str, batch_no: int = 5) -> DataFrame:
    """Insert batch rows whose ItemId the table lacks, NULL ids included."""
    t = _table(spark, "inventory-merge-insert")
    t.commit(_stock(spark, data_dir), "create")
    source = typed_batch(spark, data_dir, batch_no).select(*INVENTORY_COLS)
    t.commit(M.merge_insert_missing(t.current(), source, KEY), "merge")
    return t.current()


def _merged_batches(spark: SparkSession, data_dir: str, name: str) -> tuple[VersionedTable, DataFrame]:
    """The inventory table after a merge of every change batch in arrival order, and the typed records of the batches."""
    t = _table(spark, name)
    t.commit(_stock(spark, data_dir), "create")
    typed = _typed_once(spark, data_dir)
    numbers = typed.select("batch_no").distinct().collect()
    for b in sorted(r[0] for r in numbers if r[0] is not None):
        t.commit(_upsert(t.current(), typed.filter(F.col("batch_no") == b)), "merge")
    return t, typed


def inventory_batches_merge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every change batch in arrival order, storing the table after each one."""
    return _merged_batches(spark, data_dir, "inventory-merge-all")[0].current()


def withdraw_batch(table: VersionedTable, typed: DataFrame, batch_no: int, created: int = 0) -> DataFrame:
    """Take one merged batch back out of ``table``; returns the rows that this changes.

    ``typed`` holds the records of all merged batches and ``created`` is the version before the
    first merge.  Only items of the withdrawn batch are decided again: by the last other
    batch that holds them, else by the created table.  Where a later batch has overwritten the withdrawn
    one, nothing changes.  Withdrawing a batch again finds no change and stores no version.
    """
    keyed = F.col("ItemId").isNotNull()
    withdrawn, others = F.col("batch_no") == batch_no, F.col("batch_no") != batch_no
    items = typed.filter(withdrawn & keyed).select("ItemId").distinct()
    merged = M.latest_per_key(typed.filter(others & keyed).join(items, "ItemId", "left_semi"), KEY,
                              [F.col("batch_no").desc(), F.col("record_id").desc()]).select(*INVENTORY_COLS)
    untouched = table.as_of(created).join(items, "ItemId", "left_semi").join(merged, "ItemId", "left_anti")
    right = merged.unionByName(untouched).select("ItemId", F.struct("ItemName", "NumberSold").alias("restored"))
    now, then = F.struct("ItemName", "NumberSold"), F.col("restored")
    changed = (table.current().join(items, "ItemId", "left_semi").join(right, "ItemId", "left")
               .filter(then.isNull() | ~now.eqNullSafe(then))
               .select("ItemId", F.when(then.isNull(), "remove").otherwise("revert").alias("action"),
                       F.col("ItemName").alias("withdrawn_name"), F.col("NumberSold").alias("withdrawn_sold"),
                       F.col("restored.ItemName").alias("restored_name"), F.col("restored.NumberSold").alias("restored_sold")))
    # Records without an id are rows of their own; equal ones are told apart only by their number.
    loose = table.as_of(created).filter(~keyed).unionByName(typed.filter(others & ~keyed).select(*INVENTORY_COLS))
    surplus = table.current().filter(~keyed).exceptAll(loose).select(
        "ItemId", F.lit("remove").alias("action"), F.col("ItemName").alias("withdrawn_name"),
        F.col("NumberSold").alias("withdrawn_sold"), F.lit(None).cast("string").alias("restored_name"),
        F.lit(None).cast("int").alias("restored_sold"))
    path = new_work_dir(table.spark, "inventory-withdrawal")
    changes = changed.unionByName(surplus)
    changes.write.parquet(path)
    changes = table.spark.read.schema(changes.schema).parquet(path)
    if not changes.isEmpty():
        reverted = changes.filter("action = 'revert'").select(
            "ItemId", F.col("restored_name").alias("ItemName"), F.col("restored_sold").alias("NumberSold"))
        kept = table.current().filter(keyed).join(changes.filter(keyed).select("ItemId"), "ItemId", "left_anti")
        table.commit(kept.unionByName(reverted).unionByName(loose), "withdraw")
    return changes


def inventory_batch_withdrawal(spark: SparkSession, data_dir: str, batch_no: int = 5) -> DataFrame:
    """Withdraw one bad change batch after later ones were merged on top of it: the rows that this reverts or removes."""
    return withdraw_batch(*_merged_batches(spark, data_dir, "inventory-withdraw"), batch_no)


# ------------------------------------------------------------------ versions

def _dml_sequence(spark, data_dir, name) -> VersionedTable:
    """Versions 0 create, 1 append batch 1, 2 update Pen, 3 merge batch 2, 4 delete Pen."""
    t = _table(spark, name)
    t.commit(_stock(spark, data_dir), "create")
    t.append(typed_batch(spark, data_dir, 1).select(*INVENTORY_COLS))
    t.commit(_pen_update(t.current()), "update")
    t.commit(_upsert(t.current(), typed_batch(spark, data_dir, 2, keep=["record_id"])), "merge")
    t.commit(_pen_delete(t.current()), "delete")
    return t


def inventory_dml_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after create, append, update, merge and delete (version 4)."""
    return _dml_sequence(spark, data_dir, "inventory-dml").current()


def inventory_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version of the maintenance sequence: operation and resulting size."""
    return _dml_sequence(spark, data_dir, "inventory-history").history()


def inventory_version_as_of(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The inventory table as of an earlier version of the maintenance sequence."""
    return _dml_sequence(spark, data_dir, "inventory-as-of").as_of(version)


def inventory_table_reopened(spark: SparkSession, data_dir: str, batches: tuple[int, ...] = (3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Size and units sold of every version, after later runs merged further batches into the stored table.

    Each run opens the table by its location alone.
    """
    path, typed = _dml_sequence(spark, data_dir, "inventory-reopened").path, _typed_once(spark, data_dir)
    for b in batches:
        t = VersionedTable(spark, path, INVENTORY_SCHEMA)
        t.commit(_upsert(t.current(), typed.filter(F.col("batch_no") == b)), "merge")
    last = VersionedTable(spark, path, INVENTORY_SCHEMA)
    read = [last.as_of(v).agg(F.count(F.lit(1)).alias("row_count"), F.sum("NumberSold").alias("units_sold"),
                              F.count_if(F.col("ItemId").isNull()).alias("null_ids")).withColumn("version", F.lit(v).cast("bigint"))
            for v in range(last.version + 1)]
    return last.history().select("version", "operation").join(union_by_name(*read), "version").select(
        "version", "operation", "row_count", "units_sold", "null_ids")


def version_diff(before: DataFrame, after: DataFrame, cols: list[str]) -> DataFrame:
    """Whole-row values whose number of occurrences differs between two states (NULLs equal)."""
    tagged = (before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
              .unionByName(after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_b").cast("bigint").alias("count_before"),
                                       F.sum("_a").cast("bigint").alias("count_after"))
    return counts.filter(F.col("count_before") != F.col("count_after"))


def inventory_version_diff(spark: SparkSession, data_dir: str, v1: int = 1, v2: int = 4) -> DataFrame:
    """Row-by-row comparison of two versions of the maintenance sequence."""
    t = _dml_sequence(spark, data_dir, "inventory-diff")
    return version_diff(t.as_of(v1), t.as_of(v2), INVENTORY_COLS)


# ------------------------------------------------------------------ schema checks

def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, records with values of the wrong JSON type; accepted batches are appended."""
    batches = _batches(spark, data_dir)
    report = RC.batch_type_report(batches)
    t = _table(spark, "inventory-enforce-types")
    t.commit(_stock(spark, data_dir), "create")
    accepted = batches.join(report.filter("accepted").select("batch_no"), "batch_no", "left_semi")
    p = RC.parsed(accepted).filter(F.col("_obj").isNotNull())
    t.append(p.select(*RC.fields_ignoring_case(F.col("_members"))))
    return report.select("batch_no", "records", "type_errors", "accepted")


def enforce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, records carrying unknown columns; accepted batches are appended."""
    batches = _batches(spark, data_dir)
    report = RC.batch_column_report(batches)
    t = _table(spark, "inventory-enforce-columns")
    t.commit(_stock(spark, data_dir), "create")
    accepted = batches.join(report.filter("accepted").select("batch_no"), "batch_no", "left_semi")
    p = RC.parsed(accepted).filter(F.col("_obj").isNotNull())
    t.append(p.select(*RC.fields_ignoring_case(F.col("_members"))))
    return report.select("batch_no", "records", "unknown_field_records", "malformed", "accepted")


def append_merge_schema(spark: SparkSession, data_dir: str,
                        new_columns: tuple[tuple[str, str], ...] = (("Sold", "bigint"), ("Discount", "double"))
                        ) -> DataFrame:
    """Append all well-typed records, adding unseen fields as new trailing columns.

    ``new_columns`` are the columns this evolution adds, in order and with their types,
    even when no record of the input carries them; any other new field found in the
    records follows in order of first arrival with an inferred type.
    """
    batches = _batches(spark, data_dir)
    found = RC.extra_field_types(batches, RC.KNOWN_NAMES + [n for n, _ in new_columns], ["batch_no", "record_id"])
    extra = list(new_columns) + found
    p = RC.parsed(batches).filter(F.col("_obj").isNotNull())
    members = F.col("_members")
    name = J.field_ignoring_case(members, "ItemName")
    fits = ~RC.type_error(members) & (name.isNull() | J.as_string(name).isNotNull())
    rows = p.filter(fits).select(*RC.fields_ignoring_case(members),
                                 *[J.TYPED_ACCESS[t](J.field_ignoring_case(members, n)).alias(n) for n, t in extra])
    t = _table(spark, "inventory-merge-schema")
    t.commit(_stock(spark, data_dir), "create")
    t.evolve(StructType([*INVENTORY_SCHEMA.fields, *rows.schema.fields[len(INVENTORY_COLS):]]))
    t.append(rows)
    return t.current()


def validated_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every record; append the valid ones and store the rest with reason and raw text."""
    p = RC.parsed(_batches(spark, data_dir))
    judged = p.withColumn("reason", RC.validation_reason(F.col("_obj"), F.col("_members")))
    root = new_work_dir(spark, "inventory-validated")
    judged.select("record_id", "batch_no", "reason", "record", *RC.fields_ignoring_case(F.col("_members")),
                  ).write.mode("overwrite").parquet(f"{root}/judged")
    stored = spark.read.parquet(f"{root}/judged")
    t = VersionedTable(spark, f"{root}/inventory", INVENTORY_SCHEMA)
    t.commit(_stock(spark, data_dir), "create")
    t.append(stored.filter(F.col("reason").isNull()).select(*INVENTORY_COLS))
    stored.filter(F.col("reason").isNotNull()).select("record_id", "batch_no", "reason", "record") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    status = F.when(F.col("reason").isNull(), "appended").otherwise("quarantined")
    return stored.select("record_id", "batch_no", status.alias("status"), "reason")


# ------------------------------------------------------------------ reads

def inventory_sql_view(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """Items sold at least ``threshold`` through SQL over a named view (names resolve ignoring case)."""
    view = "inventory_" + new_work_dir(spark, "view").rsplit("-", 1)[-1]
    return sql_over_view(_stock(spark, data_dir), view, f"SELECT * FROM {view} WHERE numbersold >= {int(threshold)}")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its position by ItemName (NULL first, code-point order), then ItemId."""
    order = [F.col("ItemName").asc_nulls_first(), F.col("ItemId").asc_nulls_first()]
    return sort_with_position(_stock(spark, data_dir), order).select("pos", *INVENTORY_COLS)


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change records read into a table whose columns and types are inferred from them.

    Field names that differ only in letter case are one column (the first spelling
    seen); malformed records give no row.
    """
    batches = _batches(spark, data_dir)
    fields = RC.inferred_fields(batches, ["batch_no", "record_id"])
    p = RC.parsed(batches).filter(F.col("_obj").isNotNull())
    members = F.col("_members")
    return p.select("record_id", "batch_no",
                    *[RC.as_inferred(J.field_ignoring_case(members, n), t).alias(n) for n, t in fields])
