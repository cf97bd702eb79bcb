"""Load metadata and run history: lineage, type mapping, checks and census.

The load-definition tables (tasks, column mappings, data objects) are control
tables of fixed size, so they are broadcast into joins.  Questions about the
replicated source tables (changed rows, freshness, watermarks, NULL counts) are
answered by one plan over all tables: each table contributes a pruned,
filtered scan, the scans are unioned and aggregated once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import join_skipping_null, join_strict
from ..functions.timefn import shift_minutes, text_to_timestamp, ts_lit, whole_minutes_between, \
    whole_seconds_between
from ..functions.types import lake_type, sql_type
from ..operators.prepare import compare
from ..session import work_dir
from ..sources import schemas
from ..sources.lake import read_source
from ..spec import OPERATORS
from .control import ControlStore

REPLICATED_TABLES = list(schemas.REPLICATED)
CHANGE_COLUMN = "sinkmodifiedon"
D = dt.datetime


def _tasks(spark, data_dir):
    return read_source(spark, data_dir, "load_tasks")


def _mappings(spark, data_dir):
    return read_source(spark, data_dir, "column_mappings")


def _objects(spark, data_dir):
    return read_source(spark, data_dir, "data_objects")


def qualified(db: Column, schema: Column, obj: Column) -> Column:
    """``db.schema.object`` in lower case; a NULL schema drops its part."""
    return F.lower(join_skipping_null(".", db, schema, obj))


def active_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where((F.col("isactive") == 1) & (F.col("job_isactive") == 1))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active task's source and target tables, one row per mapped column."""
    objects = _objects(spark, data_dir).where(F.col("isactive") == 1)
    src = F.broadcast(objects.select(
        F.col("object_id").alias("sourceobjectid"),
        qualified(F.col("database_name"), F.col("schema_name"), F.col("object_name"))
        .alias("source_table"), F.col("connection_type").alias("source_connection")))
    tgt = F.broadcast(objects.select(
        F.col("object_id").alias("targetobjectid"),
        qualified(F.col("database_name"), F.col("schema_name"), F.col("object_name"))
        .alias("target_table"), F.col("connection_type").alias("target_connection")))
    maps = _mappings(spark, data_dir).where(F.col("isactive") == 1)
    t = active_tasks(_tasks(spark, data_dir))
    return (t.join(src, "sourceobjectid").join(tgt, "targetobjectid")
            .join(F.broadcast(maps), "task_id")
            .select("task_id", "job_name", "source_table", "source_connection", "target_table",
                    "target_connection", F.col("source_column_name").alias("source_column"),
                    F.col("target_column_name").alias("target_column"),
                    F.col("target_column_dtype").alias("target_dtype"),
                    "is_primary", "is_scd1", "is_scd2"))


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's qualified name, strict name and landing folder."""
    o = _objects(spark, data_dir)
    db, sc, ob = F.col("database_name"), F.col("schema_name"), F.col("object_name")
    return o.select(
        "object_id",
        qualified(db, sc, ob).alias("qualified_name"),
        F.lower(join_strict(".", db, sc, ob)).alias("strict_name"),
        F.coalesce(F.col("folder_path"), F.lower(join_skipping_null("_", db, sc, ob)))
        .alias("landing_folder"))


def declared_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake column types for each mapping's declared source and target types."""
    return _mappings(spark, data_dir).select(
        "mapping_id", lake_type(F.col("source_column_dtype")).alias("source_lake_type"),
        lake_type(F.col("target_column_dtype")).alias("target_lake_type"))


def watermark_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text watermarks read as timestamps and dates; flags as text."""
    t = _tasks(spark, data_dir)
    ts = text_to_timestamp(F.col("incremental_value"))
    return t.select("task_id", ts.alias("watermark_ts"), F.to_date(ts).alias("watermark_date"),
                    F.col("is_incremental").cast("string").alias("incremental_text"))


def _valid_value(value: Column, dtype: Column) -> Column:
    """True when the stored watermark text is a valid value of its declared type."""
    lt = lake_type(dtype)
    v = F.trim(value)
    return (F.when(lt.isin("timestamp_ntz", "date"), text_to_timestamp(v).isNotNull())
            .when(lt.isin("int", "bigint", "tinyint"), v.try_cast("bigint").isNotNull())
            .when(lt.isin("float", "double"), v.try_cast("double").isNotNull())
            .when(lt.startswith("decimal"), v.try_cast("decimal(38,6)").isNotNull())
            .when(lt == "string", F.lit(True))
            .otherwise(F.lit(False)))


def validate_load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in active task definitions that would make a load wrong or fail."""
    t = _tasks(spark, data_dir).where(F.col("isactive") == 1)
    m = _mappings(spark, data_dir).where(F.col("isactive") == 1)
    per_task = m.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_maps"),
        F.count_if(F.col("is_primary") == 1).alias("n_keys"),
        F.count_if(F.col("is_scd2") == 1).alias("n_scd2"),
        F.collect_set(F.lower(F.trim("source_column_name"))).alias("sources"),
        (F.count(F.lit(1)) > F.count_distinct(F.lower(F.trim("target_column_name"))))
        .alias("dup_target"),
    )
    j = t.join(F.broadcast(per_task), "task_id", "left")
    n_maps = F.coalesce(F.col("n_maps"), F.lit(0))
    inc = F.col("is_incremental") == 1
    checks = {
        "no_mapping": n_maps == 0,
        "no_key": (F.col("is_merge") == 1) & (F.coalesce(F.col("n_keys"), F.lit(0)) == 0),
        "append_with_scd2": (F.col("is_merge") == 0) & (F.coalesce(F.col("n_scd2"), F.lit(0)) > 0),
        "bad_operator": inc & ~F.coalesce(F.trim("incremental_operator").isin(list(OPERATORS)),
                                          F.lit(False)),
        "bad_watermark": inc & ~F.coalesce(
            _valid_value(F.col("incremental_value"), F.col("incremental_column_dtype")),
            F.lit(False)),
        "order_not_mapped": F.col("partition_orderby_column").isNotNull() & ~F.coalesce(
            F.array_contains(F.col("sources"), F.lower(F.trim("partition_orderby_column"))),
            F.lit(False)),
        "duplicate_target": F.coalesce(F.col("dup_target"), F.lit(False)),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return j.select("task_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("problem"))


def _changes(spark, data_dir, tables: Iterable[str], column: str = CHANGE_COLUMN,
             where: Column | None = None) -> DataFrame:
    """``(table_name, <column>)`` of every listed table, as one union."""
    parts = []
    for t in tables:
        df = read_source(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.col(column))
        parts.append(df.where(where) if where is not None else df)
    return reduce(DataFrame.unionByName, parts)


def _table_list(spark, tables) -> DataFrame:
    return spark.createDataFrame([(t,) for t in tables], "table_name string")


CENSUS_SINCE = D(2025, 6, 1)


def census(spark: SparkSession, data_dir: str, since: dt.datetime = CENSUS_SINCE,
           exclude: Sequence[str] = (), tables: Sequence[str] = tuple(REPLICATED_TABLES)
           ) -> DataFrame:
    """Rows changed after ``since`` per table; tables without changes show 0."""
    keep = [t for t in tables if t.lower() not in {e.lower() for e in exclude}]
    changed = _changes(spark, data_dir, keep, where=F.col(CHANGE_COLUMN) > ts_lit(since))
    counts = changed.groupBy("table_name").agg(F.count(F.lit(1)).alias("changed_rows"))
    return (F.broadcast(_table_list(spark, keep)).join(counts, "table_name", "left")
            .select(F.lower("table_name").alias("table_name"),
                    F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows")))


def change_census(spark: SparkSession, data_dir: str, run_ts: dt.datetime = D(2025, 7, 1),
                  since: dt.datetime = CENSUS_SINCE, exclude: Sequence[str] = ()) -> DataFrame:
    """Census of changed rows, written with the run time to the census table."""
    store = ControlStore(spark, work_dir(spark, "census"))
    store.write_census(census(spark, data_dir, since, exclude), run_ts)
    return store.census().where(F.col("run_time") == ts_lit(run_ts)).select(
        "table_name", "changed_rows")


INITIAL_WATERMARK_TEXT = "1900-01-01"


def stale_tables(spark: SparkSession, data_dir: str, since: dt.datetime = CENSUS_SINCE,
                 counts: DataFrame | None = None) -> DataFrame:
    """Tasks that must run now, one row per reason: changed, not_created,
    initial_watermark."""
    objects = F.broadcast(_objects(spark, data_dir))
    src = objects.select(F.col("object_id").alias("sourceobjectid"),
                         F.lower("object_name").alias("table_name"))
    tgt = objects.select(F.col("object_id").alias("targetobjectid"),
                         F.col("iscreated").alias("target_created"))
    t = (active_tasks(_tasks(spark, data_dir)).join(src, "sourceobjectid")
         .where(F.col("table_name").isin(REPLICATED_TABLES))
         .join(tgt, "targetobjectid", "left"))
    counts = census(spark, data_dir, since) if counts is None else counts
    j = t.join(F.broadcast(counts), "table_name", "left")
    reasons = F.array(
        F.when(F.col("changed_rows") > 0, F.lit("changed")),
        F.when(F.col("target_created") == 0, F.lit("not_created")),
        F.when(F.trim("incremental_value").startswith(INITIAL_WATERMARK_TEXT),
               F.lit("initial_watermark")),
    )
    return j.select("task_id", F.explode(F.filter(reasons, lambda x: x.isNotNull()))
                    .alias("reason"))


LOOKBACK_MINUTES = 90


def lookback_bounds(spark: SparkSession, data_dir: str,
                    overrides: Mapping[int, dt.datetime | None] | None = None,
                    success_only: bool = False) -> DataFrame:
    """Per job: start of its latest run, minus 90 minutes unless overridden.

    A run is one lineage id within a job; its start is its earliest row.
    Failed runs count too unless ``success_only``.
    """
    log = read_source(spark, data_dir, "run_log")
    if success_only:
        log = log.where(F.lower(F.trim("status")).isin("success", "1"))
    jobs = _tasks(spark, data_dir).select("task_id", "job_id", "job_name")
    runs = (log.join(F.broadcast(jobs), "task_id")
            .groupBy("job_id", "lineage_id").agg(F.min("starttime").alias("run_start")))
    latest = runs.groupBy("job_id").agg(F.max("run_start").alias("latest_run_start"))
    names = jobs.groupBy("job_id").agg(F.min("job_name").alias("job_name"))
    out = latest.join(F.broadcast(names), "job_id").withColumn(
        "lookback_from", shift_minutes(F.col("latest_run_start"), -LOOKBACK_MINUTES))
    if overrides:
        given = {k: v for k, v in overrides.items() if v is not None}
        if given:
            ov = spark.createDataFrame(list(given.items()), "job_id int, override timestamp_ntz")
            out = out.join(F.broadcast(ov), "job_id", "left").withColumn(
                "lookback_from", F.coalesce("override", "lookback_from")).drop("override")
    return out.select("job_id", "job_name", "latest_run_start", "lookback_from")


def _op_compare(c: Column, op: Column, value: Column) -> Column:
    """``c op value`` with the operator taken from a column; unknown fails."""
    out = None
    for o in OPERATORS:
        cond = op == F.lit(o)
        out = F.when(cond, compare(c, o, value)) if out is None else out.when(cond, compare(c, o, value))
    return F.coalesce(out.otherwise(F.lit(False)), F.lit(False))


def watermark_candidates(spark: SparkSession, data_dir: str, job_id: int = 1) -> DataFrame:
    """Active incremental tasks of a job with their source table and stored watermark."""
    objects = F.broadcast(_objects(spark, data_dir).select(
        F.col("object_id").alias("sourceobjectid"), F.lower("object_name").alias("table_name")))
    t = _tasks(spark, data_dir).where((F.col("job_id") == job_id) & (F.col("isactive") == 1)
                                      & (F.col("is_incremental") == 1))
    return t.join(objects, "sourceobjectid").select(
        "task_id", "table_name", F.trim("incremental_operator").alias("op"),
        text_to_timestamp(F.col("incremental_value")).alias("previous_watermark"))


def next_watermarks(spark: SparkSession, data_dir: str, job_id: int = 1) -> DataFrame:
    """Per task: the greater of the stored watermark and the newest change that
    passes the task's filter; the stored one when nothing passes."""
    tasks = watermark_candidates(spark, data_dir, job_id)
    tables = [t for t in REPLICATED_TABLES]
    changes = _changes(spark, data_dir, tables, where=F.col(CHANGE_COLUMN).isNotNull())
    # Each change row meets only the tasks reading its table; tasks are few.
    j = changes.join(F.broadcast(tasks), "table_name").where(
        _op_compare(F.col(CHANGE_COLUMN), F.col("op"), F.col("previous_watermark")))
    high = j.groupBy("task_id").agg(F.max(CHANGE_COLUMN).alias("high"))
    return tasks.join(high, "task_id", "left").select(
        "task_id", "previous_watermark",
        F.when(F.col("high").isNull(), F.col("previous_watermark"))
        .otherwise(F.greatest("high", "previous_watermark")).alias("new_watermark"))


def high_watermark(spark: SparkSession, data_dir: str, run_ts: dt.datetime = D(2025, 7, 1),
                   root: str | None = None) -> DataFrame:
    """Next watermark of each active incremental task of job 1, stored for its next run.

    ``root`` is the folder of the run state; the values come back from there, so what is
    returned is what a next run will start from.
    """
    found = next_watermarks(spark, data_dir, 1)
    store = ControlStore(spark, root or work_dir(spark, "watermarks"))
    return store.save_watermarks(found, run_ts)


def load_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and day: runs, failures, unfinished runs, rows read, longest run."""
    log = read_source(spark, data_dir, "run_log")
    jobs = F.broadcast(_tasks(spark, data_dir).select("task_id", "job_id"))
    status = F.lower(F.trim("status"))
    return log.join(jobs, "task_id").groupBy("job_id", F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status.isin("failed", "0")).alias("failed"),
        F.count_if(F.col("endtime").isNull()).alias("unfinished"),
        F.coalesce(F.sum("source_record_count"), F.lit(0)).cast("bigint").alias("records"),
        F.max(whole_seconds_between(F.col("starttime"), F.col("endtime"))).alias("max_seconds"))


AS_OF = D(2025, 7, 1)


def freshness_audit(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per replicated table: rows, latest change and its lag behind ``as_of``."""
    changes = _changes(spark, data_dir, REPLICATED_TABLES)
    agg = changes.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"),
                                            F.max(CHANGE_COLUMN).alias("last_change"))
    out = F.broadcast(_table_list(spark, REPLICATED_TABLES)).join(agg, "table_name", "left")
    return out.select("table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      "last_change",
                      whole_minutes_between(F.col("last_change"), ts_lit(as_of)).alias("lag_minutes"))


NULL_CHECK_TABLES = ("custtable_feed", "vendtrans")


def null_violations(spark: SparkSession, data_dir: str, job_id: int = 1,
                    tables: Sequence[str] = NULL_CHECK_TABLES) -> DataFrame:
    """NULLs in columns declared NOT NULL, per task and source column.

    The declared columns come from the mapping table (a small control table);
    each source table is then scanned once, counting NULLs of all its
    declared columns together.
    """
    objects = F.broadcast(_objects(spark, data_dir).select(
        F.col("object_id").alias("sourceobjectid"), F.lower("object_name").alias("table_name")))
    t = (_tasks(spark, data_dir).where((F.col("isactive") == 1) & (F.col("job_id") == job_id))
         .join(objects, "sourceobjectid").where(F.col("table_name").isin(list(tables))))
    m = _mappings(spark, data_dir).where((F.col("isactive") == 1) & (F.col("is_nullable") == 0))
    wanted = t.join(m, "task_id").select("task_id", "table_name",
                                         F.lower(F.trim("source_column_name")).alias("column"))
    needed = {}
    for r in wanted.select("table_name", "column").distinct().collect():
        needed.setdefault(r["table_name"], set()).add(r["column"])
    parts = []
    for table, cols in sorted(needed.items()):
        src = read_source(spark, data_dir, table)
        lookup = {c.lower(): c for c in src.columns}
        present = sorted(c for c in cols if c in lookup)
        if not present:
            continue
        counts = src.agg(*[F.count_if(F.col(lookup[c]).isNull()).alias(c) for c in present])
        stack = ", ".join(f"'{c}', `{c}`" for c in present)
        parts.append(counts.selectExpr(f"stack({len(present)}, {stack}) as (column, null_rows)")
                     .withColumn("table_name", F.lit(table)))
    if not parts:
        return spark.createDataFrame([], "task_id int, source_column string, null_rows bigint")
    counted = reduce(DataFrame.unionByName, parts)
    return wanted.join(F.broadcast(counted), ["table_name", "column"]).select(
        "task_id", F.col("column").alias("source_column"), "null_rows")


SERVING_CONNECTION = "sqlserver"
TECHNICAL_SQL = [("scd1checksum", "BIGINT"), ("scd2checksum", "BIGINT"), ("dwh_id", "BIGINT"),
                 ("etllastmodifiedtimestamp", "DATETIME2")]
VALIDITY_SQL = [("validfromdate", "DATETIME2"), ("validtodate", "DATETIME2"),
                ("validflag", "TINYINT")]


def serving_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column definitions of serving tables not yet created, and their staging twins."""
    objects = _objects(spark, data_dir).where(
        (F.col("isactive") == 1) & (F.col("connection_type") == SERVING_CONNECTION)
        & (F.col("iscreated") == 0))
    tgt = F.broadcast(objects.select(F.col("object_id").alias("targetobjectid"), "schema_name",
                                     "object_name"))
    m = _mappings(spark, data_dir).where(F.col("isactive") == 1)
    t = active_tasks(_tasks(spark, data_dir)).join(tgt, "targetobjectid")
    tm = t.join(F.broadcast(m), "task_id")
    names = F.array(
        F.struct(join_skipping_null(".", F.col("schema_name"), F.col("object_name")).alias("table_name"),
                 F.lit(False).alias("staging")),
        F.struct(join_skipping_null(".", F.col("schema_name"),
                                    F.concat(F.lit("stg_"), F.col("object_name"))).alias("table_name"),
                 F.lit(True).alias("staging")))
    per_table = tm.select("task_id", F.explode(names).alias("t"), "target_column_name",
                          "target_column_dtype", "is_nullable", "is_scd2")
    mapped = per_table.select(
        "task_id", F.col("t.table_name").alias("table_name"),
        F.col("target_column_name").alias("column_name"),
        sql_type(F.col("target_column_dtype")).alias("sql_type"),
        (~F.col("t.staging") & (F.col("is_nullable") == 0)).alias("not_null"))
    hist = per_table.groupBy("task_id", F.col("t.table_name").alias("table_name")).agg(
        F.max(F.col("is_scd2") == 1).alias("historical"))
    extra = [F.struct(F.lit(n).alias("column_name"), F.lit(s).alias("sql_type"),
                      F.lit(False).alias("hist")) for n, s in TECHNICAL_SQL]
    extra += [F.struct(F.lit(n).alias("column_name"), F.lit(s).alias("sql_type"),
                       F.lit(True).alias("hist")) for n, s in VALIDITY_SQL]
    tech = hist.select("task_id", "table_name", "historical", F.explode(F.array(*extra)).alias("c"))
    tech = tech.where(~F.col("c.hist") | F.col("historical")).select(
        "task_id", "table_name", F.col("c.column_name").alias("column_name"),
        F.col("c.sql_type").alias("sql_type"), F.lit(False).alias("not_null"))
    return mapped.unionByName(tech)


def serving_schema_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definitions of the serving and staging tables to create; the tables are
    created (empty) and their objects marked created."""
    defs = serving_definitions(spark, data_dir).select("table_name", "column_name", "sql_type",
                                                       "not_null")
    create_serving_tables(spark, data_dir, work_dir(spark, "serving-tables"))
    return defs


# DuckDB SQL stating what the jobs above return, used as test oracles.

_QUALIFIED = "lower(concat_ws('.', {p}database_name, {p}schema_name, {p}object_name))"

COLUMN_LINEAGE_SQL = f"""
SELECT t.task_id, t.job_name, {_QUALIFIED.format(p='so.')} AS source_table,
       so.connection_type AS source_connection, {_QUALIFIED.format(p='tg.')} AS target_table,
       tg.connection_type AS target_connection, m.source_column_name AS source_column,
       m.target_column_name AS target_column, m.target_column_dtype AS target_dtype,
       m.is_primary, m.is_scd1, m.is_scd2
FROM load_tasks t JOIN column_mappings m ON m.task_id = t.task_id AND m.isactive = 1
JOIN data_objects so ON so.object_id = t.sourceobjectid AND so.isactive = 1
JOIN data_objects tg ON tg.object_id = t.targetobjectid AND tg.isactive = 1
WHERE t.isactive = 1 AND t.job_isactive = 1
"""

QUALIFIED_NAMES_SQL = f"""
SELECT object_id, {_QUALIFIED.format(p='')} AS qualified_name,
       lower(database_name || '.' || schema_name || '.' || object_name) AS strict_name,
       coalesce(folder_path, lower(concat_ws('_', database_name, schema_name, object_name)))
         AS landing_folder
FROM data_objects
"""

_LAKE_TYPE = """CASE
  WHEN lower(trim({c})) IN ('int') THEN 'int' WHEN lower(trim({c})) = 'bigint' THEN 'bigint'
  WHEN lower(trim({c})) = 'bit' THEN 'tinyint' WHEN lower(trim({c})) = 'real' THEN 'float'
  WHEN lower(trim({c})) = 'float' THEN 'double'
  WHEN lower(trim({c})) IN ('decimal', 'numeric') THEN 'decimal(38,6)'
  WHEN regexp_matches(lower(trim({c})), '^(nvarchar|varchar|uniqueidentifier)(\\s*\\([^)]*\\))?$')
    THEN 'string'
  WHEN lower(trim({c})) IN ('datetime2', 'datetime', 'timestamp') THEN 'timestamp_ntz'
  WHEN lower(trim({c})) = 'date' THEN 'date'
  ELSE lower(trim({c})) END"""

DECLARED_TYPES_SQL = f"""
SELECT mapping_id, {_LAKE_TYPE.format(c='source_column_dtype')} AS source_lake_type,
       {_LAKE_TYPE.format(c='target_column_dtype')} AS target_lake_type FROM column_mappings
"""

_WM_TS = ("coalesce(try_strptime(trim(incremental_value), '%Y-%m-%d %H:%M:%S'), "
          "try_strptime(trim(incremental_value), '%Y-%m-%d'))")

WATERMARK_CASTS_SQL = f"""
SELECT task_id, {_WM_TS} AS watermark_ts, ({_WM_TS})::DATE AS watermark_date,
       is_incremental::VARCHAR AS incremental_text FROM load_tasks
"""

CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE sinkmodifiedon > TIMESTAMP '2025-06-01')"
    f" AS changed_rows FROM {t}" for t in REPLICATED_TABLES)

STALE_TABLES_SQL = f"""
WITH c AS ({CENSUS_SQL}),
t AS (SELECT t.task_id, lower(so.object_name) AS table_name, tg.iscreated, t.incremental_value
      FROM load_tasks t JOIN data_objects so ON so.object_id = t.sourceobjectid
      LEFT JOIN data_objects tg ON tg.object_id = t.targetobjectid
      WHERE t.isactive = 1 AND t.job_isactive = 1
        AND lower(so.object_name) IN ({", ".join(f"'{x}'" for x in REPLICATED_TABLES)}))
SELECT task_id, 'changed' AS reason FROM t JOIN c USING (table_name) WHERE c.changed_rows > 0
UNION ALL SELECT task_id, 'not_created' FROM t WHERE iscreated = 0
UNION ALL SELECT task_id, 'initial_watermark' FROM t WHERE trim(incremental_value) LIKE '1900-01-01%'
"""

LOOKBACK_BOUNDS_SQL = """
WITH runs AS (SELECT t.job_id, l.lineage_id, min(l.starttime) AS run_start
              FROM run_log l JOIN load_tasks t ON t.task_id = l.task_id GROUP BY 1, 2),
names AS (SELECT job_id, min(job_name) AS job_name FROM load_tasks GROUP BY 1)
SELECT r.job_id, n.job_name, max(r.run_start) AS latest_run_start,
       max(r.run_start) - INTERVAL 90 MINUTE AS lookback_from
FROM runs r JOIN names n USING (job_id) GROUP BY r.job_id, n.job_name
"""

_ALL_CHANGES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, sinkmodifiedon FROM {t}" for t in REPLICATED_TABLES)

HIGH_WATERMARK_SQL = f"""
WITH t AS (SELECT t.task_id, lower(o.object_name) AS table_name, trim(t.incremental_operator) AS op,
                  {_WM_TS.replace('incremental_value', 't.incremental_value')} AS prev
           FROM load_tasks t JOIN data_objects o ON o.object_id = t.sourceobjectid
           WHERE t.job_id = 1 AND t.isactive = 1 AND t.is_incremental = 1),
c AS ({_ALL_CHANGES}),
h AS (SELECT t.task_id, max(c.sinkmodifiedon) AS high FROM t JOIN c USING (table_name)
      WHERE CASE op WHEN '>' THEN c.sinkmodifiedon > prev WHEN '>=' THEN c.sinkmodifiedon >= prev
                    WHEN '<' THEN c.sinkmodifiedon < prev WHEN '<=' THEN c.sinkmodifiedon <= prev
                    WHEN '=' THEN c.sinkmodifiedon = prev WHEN '<>' THEN c.sinkmodifiedon <> prev
                    ELSE false END
      GROUP BY t.task_id)
SELECT t.task_id, t.prev AS previous_watermark,
       CASE WHEN h.high IS NULL THEN t.prev ELSE greatest(h.high, t.prev) END AS new_watermark
FROM t LEFT JOIN h USING (task_id)
"""

LOAD_HEALTH_SQL = """
SELECT t.job_id, l.starttime::DATE AS day, count(*) AS runs,
       count(*) FILTER (WHERE lower(trim(l.status)) IN ('failed', '0')) AS failed,
       count(*) FILTER (WHERE l.endtime IS NULL) AS unfinished,
       coalesce(sum(l.source_record_count), 0)::BIGINT AS records,
       max(floor(epoch(l.endtime - l.starttime)))::BIGINT AS max_seconds
FROM run_log l JOIN load_tasks t ON t.task_id = l.task_id GROUP BY 1, 2
"""

FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, max(sinkmodifiedon) AS last_change, "
    f"floor(epoch(TIMESTAMP '2025-07-01' - max(sinkmodifiedon)) / 60)::BIGINT AS lag_minutes "
    f"FROM {t}"
    for t in REPLICATED_TABLES)

NULL_VIOLATIONS_SQL = """
WITH w AS (SELECT t.task_id, lower(o.object_name) AS table_name,
                  lower(trim(m.source_column_name)) AS col
           FROM load_tasks t JOIN data_objects o ON o.object_id = t.sourceobjectid
           JOIN column_mappings m ON m.task_id = t.task_id
           WHERE t.isactive = 1 AND t.job_id = 1 AND m.isactive = 1 AND m.is_nullable = 0
             AND lower(o.object_name) IN ('custtable_feed', 'vendtrans')),
n AS (SELECT 'custtable_feed' AS table_name, 'id' AS col, count(*) FILTER (WHERE id IS NULL) AS c
      FROM custtable_feed
      UNION ALL SELECT 'vendtrans', 'recid', count(*) FILTER (WHERE recid IS NULL) FROM vendtrans)
SELECT w.task_id, w.col AS source_column, n.c AS null_rows FROM w JOIN n USING (table_name, col)
"""

_SQL_TYPE = """CASE lower(trim(m.target_column_dtype))
  WHEN 'int' THEN 'INT' WHEN 'bigint' THEN 'BIGINT' WHEN 'bit' THEN 'TINYINT'
  WHEN 'real' THEN 'FLOAT' WHEN 'nvarchar' THEN 'VARCHAR(MAX)' WHEN 'varchar' THEN 'VARCHAR(MAX)'
  WHEN 'uniqueidentifier' THEN 'VARCHAR(MAX)' WHEN 'datetime2' THEN 'DATETIME2'
  WHEN 'timestamp' THEN 'DATETIME2' WHEN 'datetime' THEN 'DATETIME2' WHEN 'date' THEN 'DATE'
  ELSE m.target_column_dtype END"""

SERVING_SCHEMA_SQL = f"""
WITH t AS (SELECT t.task_id, o.schema_name, o.object_name FROM load_tasks t
           JOIN data_objects o ON o.object_id = t.targetobjectid
           WHERE t.isactive = 1 AND t.job_isactive = 1 AND o.isactive = 1
             AND o.connection_type = 'sqlserver' AND o.iscreated = 0),
names AS (SELECT task_id, concat_ws('.', schema_name, object_name) AS table_name, false AS stg
          FROM t UNION ALL
          SELECT task_id, concat_ws('.', schema_name, 'stg_' || object_name), true FROM t),
m AS (SELECT * FROM column_mappings WHERE isactive = 1),
hist AS (SELECT task_id, max(is_scd2) = 1 AS h FROM m GROUP BY task_id),
tech AS (SELECT * FROM (VALUES ('scd1checksum', 'BIGINT', false), ('scd2checksum', 'BIGINT', false),
                               ('dwh_id', 'BIGINT', false),
                               ('etllastmodifiedtimestamp', 'DATETIME2', false),
                               ('validfromdate', 'DATETIME2', true), ('validtodate', 'DATETIME2', true),
                               ('validflag', 'TINYINT', true)) v(column_name, sql_type, needs_hist))
SELECT n.table_name, m.target_column_name AS column_name, {_SQL_TYPE} AS sql_type,
       (NOT n.stg AND m.is_nullable = 0) AS not_null
FROM names n JOIN m USING (task_id)
UNION ALL
SELECT n.table_name, x.column_name, x.sql_type, false
FROM names n JOIN hist h USING (task_id) CROSS JOIN tech x WHERE NOT x.needs_hist OR h.h
"""


def dispatch_order(spark: SparkSession, data_dir: str, since: dt.datetime = CENSUS_SINCE
                   ) -> DataFrame:
    """The tasks that must run now, numbered in dispatch order.

    One row per task with its reasons (sorted, comma-separated) and its source
    table's changed rows; tasks with the most changed rows go first, ties by
    task id.  The list has one row per task, so numbering it in one window is
    cheap whatever the size of the tables.
    """
    reasons = stale_tables(spark, data_dir, since).groupBy("task_id").agg(
        F.concat_ws(",", F.array_sort(F.collect_set("reason"))).alias("reasons"))
    objects = F.broadcast(_objects(spark, data_dir).select(
        F.col("object_id").alias("sourceobjectid"), F.lower("object_name").alias("table_name")))
    tasks = _tasks(spark, data_dir).select("task_id", "sourceobjectid").join(objects,
                                                                           "sourceobjectid")
    counts = census(spark, data_dir, since)
    j = reasons.join(F.broadcast(tasks), "task_id").join(F.broadcast(counts), "table_name", "left")
    from pyspark.sql import Window
    order = Window.orderBy(F.col("changed_rows").desc_nulls_last(), F.col("task_id"))
    return j.select("task_id", "table_name", "reasons",
                    F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows"),
                    F.row_number().over(order).alias("dispatch_order"))


STATUS_SUCCESS = ("success", "1")
STATUS_FAILED = ("failed", "0")


def last_run_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the latest start of a successful and of a failed run (a pivot)."""
    log = read_source(spark, data_dir, "run_log")
    jobs = F.broadcast(_tasks(spark, data_dir).select("task_id", "job_id"))
    s = F.lower(F.trim("status"))
    named = log.join(jobs, "task_id").select(
        "job_id", F.when(s.isin(*STATUS_SUCCESS), "last_success")
        .when(s.isin(*STATUS_FAILED), "last_failure").alias("name"), "starttime")
    return (named.groupBy("job_id").pivot("name", ["last_success", "last_failure"])
            .agg(F.max("starttime")))


DISPATCH_ORDER_SQL = f"""
WITH s AS ({STALE_TABLES_SQL}),
r AS (SELECT task_id, string_agg(reason, ',' ORDER BY reason) AS reasons
      FROM (SELECT DISTINCT task_id, reason FROM s) GROUP BY task_id),
c AS ({CENSUS_SQL}),
t AS (SELECT t.task_id, lower(o.object_name) AS table_name FROM load_tasks t
      JOIN data_objects o ON o.object_id = t.sourceobjectid)
SELECT r.task_id, t.table_name, r.reasons, coalesce(c.changed_rows, 0) AS changed_rows,
       row_number() OVER (ORDER BY c.changed_rows DESC NULLS LAST, r.task_id) AS dispatch_order
FROM r JOIN t USING (task_id) LEFT JOIN c USING (table_name)
"""

LAST_RUN_BY_STATUS_SQL = """
SELECT t.job_id,
       max(l.starttime) FILTER (WHERE lower(trim(l.status)) IN ('success', '1')) AS last_success,
       max(l.starttime) FILTER (WHERE lower(trim(l.status)) IN ('failed', '0')) AS last_failure
FROM run_log l JOIN load_tasks t ON t.task_id = l.task_id GROUP BY t.job_id
"""


VALIDATE_LOAD_SPECS_SQL = """
WITH t AS (SELECT * FROM load_tasks WHERE isactive = 1),
m AS (SELECT * FROM column_mappings WHERE isactive = 1),
p AS (SELECT t.task_id,
        (SELECT count(*) FROM m WHERE m.task_id = t.task_id) AS n_maps,
        (SELECT count(*) FROM m WHERE m.task_id = t.task_id AND m.is_primary = 1) AS n_keys,
        (SELECT count(*) FROM m WHERE m.task_id = t.task_id AND m.is_scd2 = 1) AS n_scd2,
        (SELECT count(*) - count(DISTINCT lower(trim(target_column_name))) FROM m
          WHERE m.task_id = t.task_id) AS dups,
        (SELECT count(*) FROM m WHERE m.task_id = t.task_id
          AND lower(trim(m.source_column_name)) = lower(trim(t.partition_orderby_column))) AS order_hits,
        t.is_merge, t.is_incremental, trim(t.incremental_operator) AS op,
        trim(t.incremental_value) AS v, lower(trim(t.incremental_column_dtype)) AS dt,
        t.partition_orderby_column AS ord
      FROM t)
SELECT task_id, 'no_mapping' AS problem FROM p WHERE n_maps = 0
UNION ALL SELECT task_id, 'no_key' FROM p WHERE is_merge = 1 AND n_keys = 0
UNION ALL SELECT task_id, 'append_with_scd2' FROM p WHERE is_merge = 0 AND n_scd2 > 0
UNION ALL SELECT task_id, 'bad_operator' FROM p
  WHERE is_incremental = 1 AND (op IS NULL OR op NOT IN ('=', '<>', '<', '<=', '>', '>='))
UNION ALL SELECT task_id, 'bad_watermark' FROM p
  WHERE is_incremental = 1 AND NOT coalesce(CASE
    WHEN dt IN ('datetime2', 'datetime', 'timestamp', 'date')
      THEN coalesce(try_strptime(v, '%Y-%m-%d %H:%M:%S'), try_strptime(v, '%Y-%m-%d')) IS NOT NULL
    WHEN dt IN ('int', 'bigint', 'bit') THEN try_cast(v AS BIGINT) IS NOT NULL
    WHEN dt IN ('real', 'float') THEN try_cast(v AS DOUBLE) IS NOT NULL
    WHEN dt IN ('decimal', 'numeric') OR dt LIKE 'decimal%' THEN try_cast(v AS DECIMAL(38,6)) IS NOT NULL
    WHEN regexp_matches(dt, '^(nvarchar|varchar|uniqueidentifier)') THEN true
    ELSE false END, false)
UNION ALL SELECT task_id, 'order_not_mapped' FROM p WHERE ord IS NOT NULL AND order_hits = 0
UNION ALL SELECT task_id, 'duplicate_target' FROM p WHERE dups > 0
"""


def create_serving_tables(spark: SparkSession, data_dir: str, serving_root: str) -> DataFrame:
    """Create every serving table and staging twin not yet created, then mark
    their objects created.

    Tables are empty Parquet tables with the definitions' columns, under
    ``serving_root``; an existing folder is left as it is.  The updated object
    list is written to ``serving_root/_objects`` and returned.
    """
    import os
    defs = serving_definitions(spark, data_dir).collect()
    spark_types = {"INT": "int", "BIGINT": "bigint", "TINYINT": "tinyint", "FLOAT": "float",
                   "VARCHAR(MAX)": "string", "DATETIME2": "timestamp_ntz", "DATE": "date"}
    tables: dict[str, list] = {}
    for r in defs:
        tables.setdefault(r["table_name"], []).append(r)
    for name, cols in sorted(tables.items()):
        ddl = ", ".join(f"`{c['column_name']}` {spark_types.get(c['sql_type'].upper(), c['sql_type'])}"
                        for c in cols)
        path = f"{serving_root.rstrip('/')}/{name}"
        if "://" in path or not os.path.exists(path):
            spark.createDataFrame([], ddl).write.mode("ignore").parquet(path)
    created = {r["task_id"] for r in defs}
    tasks = _tasks(spark, data_dir).where(F.col("task_id").isin(sorted(created))).select(
        F.col("targetobjectid").alias("object_id")).distinct().withColumn("__made", F.lit(True))
    objects = _objects(spark, data_dir).join(F.broadcast(tasks), "object_id", "left")
    objects = objects.withColumn("iscreated", F.when(F.col("__made"), F.lit(1).cast("tinyint"))
                                 .otherwise(F.col("iscreated"))).drop("__made")
    return write_objects(objects, f"{serving_root.rstrip('/')}/_objects/{uuid.uuid4().hex}")


def write_objects(objects: DataFrame, path: str) -> DataFrame:
    objects.write.parquet(path)
    return objects.sparkSession.read.parquet(path)
