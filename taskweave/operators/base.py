"""Typed base tables: the current extract, deduplicated, plus deleted records.

The export only lists records that still exist. Deleted tasks, lists and
folders are recovered from the type-2 history: an id with a closed version
that is absent from the current extract was deleted, and its latest closed
version is kept (with its first-seen values, since the history only checks
the id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.config import DEFAULT, Settings
from taskweave.functions.cleaning import MISSING_TS, null_token, parse_time, typed_value
from taskweave.operators.dedup import latest_in_place, latest_per_key


# Reference SQL (DuckDB, raw tables as views) for tasks gone from the extract:
# the latest closed history version of every id the extract no longer has, ties to
# the greatest values column by column.
DELETED_TASKS_SQL = f"""
with closed as (
    select id, title, status, valid_from, valid_to,
           row_number() over (partition by id order by valid_to desc,
               {", ".join(f'"{c}" desc nulls last' for c in schemas.TASK_COLUMNS)}, valid_from desc) as rn
    from task_history
    where valid_to is not null and id is not null
)
select id, title, status, valid_from, valid_to
from closed
where rn = 1 and id not in (select id from task_extract where id is not null)
"""

# Reference SQL (DuckDB, raw tables as views) for the next folder history
# after seeing the folder extract at the run time 2024-06-30 23:00.
SNAPSHOT_FOLDERS_SQL = """
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by id
            order by case when etag in ('', '[]', 'nan', 'None') then null else etag end desc nulls last) as rn
        from folder_extract where id is not null)
    where rn = 1
),
opened as (select * from folder_history where valid_to is null)
select * from folder_history where valid_to is not null
union all
select * exclude (valid_to),
       case when id in (select id from cur) then valid_to else timestamp '2024-06-30 23:00:00' end as valid_to
from opened
union all
select *, timestamp '2024-06-30 23:00:00' as valid_from, cast(null as timestamp) as valid_to
from cur
where id not in (select id from opened where id is not null)
"""

# Reference SQL (DuckDB, raw tables as views) for the next list history at the
# same run time; the newest raw list row has the latest parsed modification time.
SNAPSHOT_LISTS_SQL = r"""
with ranked as (
    select *, row_number() over (
        partition by id
        order by case when regexp_full_match(modifiedtime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+0000')
                      then strptime(substr(modifiedtime, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') end desc nulls last,
                 case when etag in ('', '[]', 'nan', 'None') then null else etag end desc nulls last) as rn
    from list_extract where id is not null
),
cur as (select * exclude (rn) from ranked where rn = 1),
opened as (select * from list_history where valid_to is null)
select * from list_history where valid_to is not null
union all
select * exclude (valid_to),
       case when id in (select id from cur) then valid_to else timestamp '2024-06-30 23:00:00' end as valid_to
from opened
union all
select *, timestamp '2024-06-30 23:00:00' as valid_from, cast(null as timestamp) as valid_to
from cur
where id not in (select id from opened where id is not null)
"""

#: Marks task rows that were taken from history because the extract lacks them.
RECOVERED = "recovered"


def normalize_nulls(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Missing-value tokens become NULL in every (or every named) string column."""
    names = set(columns or df.columns)
    return df.select(*[
        null_token(F.col(c)).alias(c) if c in names and f.dataType.simpleString() == "string" else F.col(c)
        for c, f in zip(df.columns, df.schema.fields)
    ])


def newest_order(entity: str) -> list[Column]:
    """Sort order that puts the newest raw version of a record first.

    Tasks and lists: latest parsed modification time, then greatest etag.
    Folders have no modification time: greatest etag. Missing values (NULL or
    a token) rank last.
    """
    etag = null_token(F.col("etag")).desc_nulls_last()
    if entity == "folder":
        return [etag]
    return [parse_time(null_token(F.col("modifiedtime"))).desc_nulls_last(), etag]


def latest_extract(extract: DataFrame, entity: str, measure: bool = False) -> DataFrame:
    """One raw row per non-NULL id: the newest version. With ``measure`` the
    repeated ids are looked up first, and only their rows are shuffled."""
    newest = latest_in_place if measure else latest_per_key
    return newest(extract, "id", newest_order(entity))


def latest_closed_versions(history: DataFrame) -> DataFrame:
    """Per id, the closed history version with the latest ``valid_to``."""
    closed = history.filter(F.col("valid_to").isNotNull())
    return latest_per_key(closed, "id", [F.col("valid_to").desc()])


def recover_deleted(extract: DataFrame, history: DataFrame) -> DataFrame:
    """Latest closed version of every id that is absent from the extract.

    A plain anti join: a NULL id in the extract matches nothing, so it cannot
    hide every deleted record the way NOT IN would.
    """
    present = extract.select("id").filter(F.col("id").isNotNull())
    return latest_closed_versions(history).join(present, "id", "left_anti")


def conform(df: DataFrame, entity: str, offset_hours: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast cleaned text to typed, prefixed columns in one projection; ``keep``
    names extra columns carried through unchanged."""
    cols = []
    for c in schemas.ENTITIES[entity]["columns"]:
        t = schemas.column_type(entity, c)
        cols.append(typed_value(F.col(c), t, offset_hours).alias(schemas.typed_name(entity, c)))
    return df.select(*cols, *keep)


def repair_status(df: DataFrame) -> DataFrame:
    """Legacy status '1' becomes '2' with a completion time, else '0'; status
    '0' drops its completion time. Both rules read the original values."""
    status, done_at = F.col("status"), F.col("completedtime")
    return df.withColumns({
        "status": F.when(status == "1", F.when(done_at.isNotNull(), "2").otherwise("0")).otherwise(status),
        "completedtime": F.when(status == "0", F.lit(None).cast("string")).otherwise(done_at),
    })


def derive_dates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.withColumns({f"todo_{c}_derived_date": F.to_date(F.col(f"todo_{c}")) for c in columns})


def base_tasks(extract: DataFrame, history: DataFrame, settings: Settings = DEFAULT, measure: bool = False) -> DataFrame:
    """Typed task table: one row per id of the extract plus recovered deletions.

    ``recovered`` marks the latter: they come from history, not from a version
    that a change would have to beat.
    """
    raw_cols = list(schemas.TASK_COLUMNS)
    current = latest_extract(extract, "task", measure).select(*raw_cols, F.lit(False).alias(RECOVERED))
    gone = recover_deleted(extract, history).select(*raw_cols, F.lit(True).alias(RECOVERED))
    rows = repair_status(normalize_nulls(current.unionByName(gone), tuple(raw_cols)))
    typed = conform(rows.withColumn("deleted", F.when(F.col(RECOVERED), F.lit("True"))
                                    .otherwise(F.col("deleted"))), "task", settings.offset_hours, keep=(RECOVERED,))
    return derive_dates(typed, schemas.TASK_DERIVED_DATES)


def inbox_list(spark, settings: Settings = DEFAULT) -> DataFrame:
    """The constant inbox list, which no list row describes."""
    values = {c: F.lit("") for c in schemas.LIST_COLUMNS}
    values.update({
        "id": F.lit(settings.inbox_id), "name": F.lit(settings.inbox_name),
    })
    row = spark.range(1).select(*[values[c].alias(schemas.typed_name("list", c)) for c in schemas.LIST_COLUMNS])
    return row.withColumns({
        "list_isowner": F.lit(True), "list_inall": F.lit(True), "list_closed": F.lit(False),
        "list_muted": F.lit(False), "list_needaudit": F.lit(False),
        "list_barcodeneedaudit": F.lit(False), "list_opentoteam": F.lit(False),
        "list_sortorder": F.lit(0).cast("bigint"), "list_usercount": F.lit(1).cast("int"),
        "list_modifiedtime": F.lit(MISSING_TS).cast("timestamp_ntz"),
    })


def base_lists(extract: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Typed list table plus recovered deletions and the inbox."""
    raw_cols = list(schemas.LIST_COLUMNS)
    current = latest_extract(extract, "list").select(*raw_cols)
    gone = recover_deleted(extract, history).select(*raw_cols)
    typed = conform(normalize_nulls(current.unionByName(gone)), "list", settings.offset_hours)
    inbox = inbox_list(extract.sparkSession, settings)
    inbox = inbox.join(typed.select("list_id"), "list_id", "left_anti")
    return typed.unionByName(inbox)


def base_folders(extract: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Typed folder table plus recovered deletions (which keep their own flag)."""
    raw_cols = list(schemas.FOLDER_COLUMNS)
    current = latest_extract(extract, "folder").select(*raw_cols)
    gone = recover_deleted(extract, history).select(*raw_cols)
    return conform(normalize_nulls(current.unionByName(gone)), "folder", settings.offset_hours)


def deleted_records(extract: DataFrame, history: DataFrame) -> DataFrame:
    """Raw latest closed version of every id missing from the extract."""
    return recover_deleted(extract, history)


def snapshot(history: DataFrame, extract: DataFrame, entity: str, run_ts, checked: tuple[str, ...] = ("id",)) -> DataFrame:
    """Next type-2 history after seeing ``extract`` at ``run_ts``.

    An open version stays open and unchanged while the extract's newest row of
    its id has the same ``checked`` values; by default only the id has to be
    there. Otherwise it is closed at ``run_ts``, and an id left without an open
    version gets a new one from the extract. Values are compared as raw text,
    NULL equal to NULL only. Closed versions are copied. Re-running with the same
    extract and ``run_ts`` returns the same table.
    """
    raw_cols = list(schemas.ENTITIES[entity]["columns"])
    ts = F.lit(run_ts).cast("timestamp_ntz")
    values = F.struct(*[F.col(c) for c in checked])
    current = latest_extract(extract, entity).select(*raw_cols)
    closed = history.filter(F.col("valid_to").isNotNull())
    opened = (history.filter(F.col("valid_to").isNull()).withColumn("_held", values)
                     .join(current.select("id", values.alias("_seen")), "id", "left")
                     .withColumn("_stays", F.col("_seen").isNotNull() & F.col("_seen").eqNullSafe(F.col("_held"))))
    still = opened.withColumn("valid_to", F.when(F.col("_stays"), F.col("valid_to")).otherwise(ts))
    new = (current.join(opened.filter("_stays").select("id").distinct(), "id", "left_anti")
                  .withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")}))
    cols = raw_cols + ["valid_from", "valid_to"]
    return closed.select(*cols).unionByName(still.select(*cols)).unionByName(new.select(*cols))
