"""Raw and typed schemas of the three extracts.

Raw extracts are written by an export client that stores every value as text,
so every raw column is a nullable string. The typed layer casts them; this
module says which column gets which type, which prefix, and which times are
UTC text to be shifted to local wall time.
"""

from __future__ import annotations

from pyspark.sql import types as T

TASK_COLUMNS = (
    "id", "projectid", "sortorder", "title", "content", "desc", "timezone", "isfloating",
    "isallday", "reminder", "reminders", "exdate", "priority", "status", "items", "progress",
    "modifiedtime", "etag", "deleted", "createdtime", "creator", "focussummaries", "columnid",
    "kind", "imgmode", "tags", "repeatfrom", "attachments", "repeattaskid", "completedtime",
    "commentcount", "completeduserid", "startdate", "duedate", "repeatflag", "pinnedtime",
    "childids", "deletedtime", "pomodorosummaries", "parentid", "annoyingalert",
    "repeatfirstdate", "modifiedtime_humanize", "duedate_humanize",
)

LIST_COLUMNS = (
    "id", "name", "isowner", "color", "inall", "sortorder", "sortoption", "sorttype",
    "usercount", "etag", "modifiedtime", "closed", "muted", "transferred", "groupid",
    "viewmode", "notificationoptions", "teamid", "permission", "kind", "timeline",
    "needaudit", "barcodeneedaudit", "opentoteam", "teammemberpermission", "source",
)

FOLDER_COLUMNS = (
    "id", "etag", "name", "showall", "sortorder", "viewmode", "sorttype", "sortoption",
    "teamid", "deleted", "userid", "timeline",
)

# Type names used by the typed layer: "string", "bigint", "int", "double",
# "boolean", "local_ts" (UTC text shifted to local time) and "ts" (not shifted).
TASK_TYPES = {
    "sortorder": "bigint",
    "priority": "int", "creator": "int", "repeatfrom": "int",
    "progress": "double", "commentcount": "double",
    "isfloating": "boolean", "isallday": "boolean", "deleted": "boolean",
    "completedtime": "local_ts", "startdate": "local_ts", "duedate": "local_ts",
    "modifiedtime": "local_ts", "createdtime": "local_ts", "repeatfirstdate": "local_ts",
    "pinnedtime": "ts",
}
# Columns that keep their raw name instead of taking the entity prefix.
TASK_UNPREFIXED = ("reminders", "childids")
# Shifted times that also get a *_derived_date column, in output order.
TASK_DERIVED_DATES = ("completedtime", "startdate", "duedate", "modifiedtime", "createdtime")

LIST_TYPES = {
    "sortorder": "bigint", "usercount": "int",
    "modifiedtime": "ts",
    "isowner": "boolean", "inall": "boolean", "closed": "boolean", "muted": "boolean",
    "needaudit": "boolean", "barcodeneedaudit": "boolean", "opentoteam": "boolean",
}

FOLDER_TYPES = {
    "sortorder": "bigint", "userid": "int",
    "showall": "boolean", "deleted": "boolean",
}

ENTITIES = {
    "task": {"columns": TASK_COLUMNS, "types": TASK_TYPES, "prefix": "todo_",
             "unprefixed": TASK_UNPREFIXED},
    "list": {"columns": LIST_COLUMNS, "types": LIST_TYPES, "prefix": "list_", "unprefixed": ()},
    "folder": {"columns": FOLDER_COLUMNS, "types": FOLDER_TYPES, "prefix": "folder_",
               "unprefixed": ()},
}

SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "local_ts": T.TimestampNTZType(),
    "ts": T.TimestampNTZType(),
}


def raw_schema(entity: str) -> T.StructType:
    """All-string schema of a raw extract."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in ENTITIES[entity]["columns"]])


def history_schema(entity: str) -> T.StructType:
    """Raw schema plus the validity interval of a type-2 snapshot."""
    return T.StructType(
        raw_schema(entity).fields
        + [T.StructField("valid_from", T.TimestampNTZType(), True),
           T.StructField("valid_to", T.TimestampNTZType(), True)]
    )


def changes_schema() -> T.StructType:
    """Raw task schema plus the arrival time of a change."""
    return T.StructType(raw_schema("task").fields + [T.StructField("arrived_at", T.TimestampNTZType(), True)])


def typed_name(entity: str, column: str) -> str:
    spec = ENTITIES[entity]
    return column if column in spec["unprefixed"] else spec["prefix"] + column


def column_type(entity: str, column: str) -> str:
    return ENTITIES[entity]["types"].get(column, "string")


GOAL_MAPPING_SCHEMA = T.StructType([
    T.StructField("folder_name", T.StringType(), True),
    T.StructField("list_name", T.StringType(), True),
    T.StructField("goals", T.StringType(), True),
])

SEARCH_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("asked_at", T.TimestampNTZType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("list_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("due_from", T.DateType(), True),
    T.StructField("due_to", T.DateType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("page_size", T.IntegerType(), True),
])
