"""The work-request status feed: usable snapshots, notification payloads,
status changes with their next status, the outbox, and the stored status
table kept as insert-or-replace snapshots.

Polls arrive as snapshots of (uuid, fetched_at, main map, extra array of
tagged payload forms).  A change is a usable snapshot whose status differs
from the uuid's stored status; per uuid the snapshots are ordered by
fetched_at (ties by status), so change detection is a window partitioned by
uuid.  The requestor, not the uuid, is the skewed key, so this partitioning
is balanced.
"""

from __future__ import annotations

import uuid as uuidlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import slug
from quarry.session import input_tag, job_dir
from quarry.sources.snapshots import read_latest_snapshot, write_snapshot  # re-exported for callers
from quarry.sources.tables import read_table

# Statuses a snapshot may carry to be processed, matched exactly.
KNOWN_STATUSES = ["Submitted", "Pending Requirements", "Accepted", "Estimate in Progress",
                  "Estimate Submitted", "Cancelled"]

# The status each known status moves to next.
NEXT_STATUS = {
    "Submitted": "Accepted",
    "Pending Requirements": "Accepted",
    "Accepted": "Estimate in Progress",
    "Estimate in Progress": "Estimate Submitted",
    "Estimate Submitted": "Submit Funding",
    "Cancelled": "none specified",
}

MISSING = "none specified"

# Payload fields of each tagged form: (output column, payload key, default).
FORM_FIELDS = {
    "schema_metaform_1": [("zone_options", "zone_options", MISSING),
                          ("project_topo", "project_topo", MISSING),
                          ("pet_record", "pet_record", MISSING)],
    "schema_metaform_2": [("estimate_type", "estimate_type", ""),
                          ("related_fde", "related_fde", MISSING),
                          ("master_project_id", "master_project_id", MISSING),
                          ("estimated_due_date", "estimated_due_date", MISSING)],
    "schema_metaform_3": [("mpo_template", "mpo_template", MISSING),
                          ("mpo_project_name", "mpo_project_name", MISSING),
                          ("project_uuid", "project_id", MISSING),
                          ("comments_for_review", "comments_for_review", MISSING)],
}

PAYLOAD_COLUMNS = ["uuid", "fetched_at", "status", "requestor", "client_sponsor_id", "alt_contact_id",
                   "project_name", "priority", "project_category", "requested_date",
                   *[c for fields in FORM_FIELDS.values() for c, _, _ in fields]]

CHANGE_COLUMNS = ["uuid", "fetched_at", "status", "previous_status", "next_status"]


def complete_requests(records: DataFrame) -> DataFrame:
    """Snapshots with both sections, a non-empty payload list and a known status."""
    status = F.col("main").getItem("external_status")
    ok = (F.col("main").isNotNull() & F.col("extra").isNotNull() & (F.size("extra") > 0)
          & status.isNotNull() & status.isin(KNOWN_STATUSES))
    return records.filter(ok).select("uuid", "fetched_at", status.alias("status"), "main", "extra")


def _main(key: str) -> Column:
    return F.col("main").getItem(key)


def _form(schema: str) -> Column:
    """The payload of the last element of ``extra`` with this schema and a
    non-empty payload (taken whole), or null."""
    hits = F.filter("extra", lambda e: (e["schema"] == schema) & (F.size(e["payload"]) > 0))
    return F.try_element_at(hits, F.lit(-1))["payload"]


def request_payloads(complete: DataFrame, *extra: Column) -> DataFrame:
    """One flat notification payload per usable snapshot, with any ``extra``
    columns; absent or null keys fall back as the notification template expects."""
    cols = [F.col("uuid"), F.col("fetched_at"), F.col("status"),
            F.coalesce(_main("requestor_id"), _main("requestor"), F.lit("")).alias("requestor"),
            F.coalesce(_main("client_sponsor_id"), F.lit("")).alias("client_sponsor_id"),
            F.coalesce(_main("alt_contact_id"), F.lit("")).alias("alt_contact_id"),
            F.coalesce(_main("name_of_request"), F.lit(MISSING)).alias("project_name"),
            F.coalesce(_main("priority"), F.lit(MISSING)).alias("priority"),
            F.coalesce(_main("project_category"), F.lit(MISSING)).alias("project_category"),
            F.coalesce(_main("updated_date"), F.lit(MISSING)).alias("requested_date")]
    for schema, fields in FORM_FIELDS.items():
        form = _form(schema)
        for out, key, default in fields:
            cols.append(F.coalesce(form.getItem(key), F.lit(default)).alias(out))
    return complete.select(*cols, *extra)


def next_status(status: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in reversed(list(NEXT_STATUS.items())):
        expr = F.when(status == k, F.lit(v)).otherwise(expr)
    return expr


def status_changes(snapshots: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Change rows of usable snapshots (with any other columns carried
    along).  ``state`` (uuid, status, changed_at) is the stored status table:
    snapshots not newer than a uuid's stored change are already processed,
    and the stored status is the starting point of the newer ones."""
    snaps = snapshots
    if state is not None:
        st = state.select(F.col("uuid").alias("_su"), F.col("status").alias("_ss"),
                          F.col("changed_at").alias("_sa"))
        snaps = (snaps.join(st, snaps["uuid"] == st["_su"], "left")
                 .filter(F.col("_sa").isNull() | (F.col("fetched_at") > F.col("_sa"))))
        seed = F.col("_ss")
    else:
        seed = F.lit(None).cast("string")
    w = Window.partitionBy("uuid").orderBy("fetched_at", "status")
    prev = F.coalesce(F.lag("status").over(w), seed) if state is not None else F.lag("status").over(w)
    marked = snaps.withColumn("previous_status", prev)
    changes = marked.filter(F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status")))
    out = changes.withColumn("next_status", next_status(F.col("status")))
    return out.drop(*[c for c in ("_su", "_ss", "_sa") if c in out.columns])


def outbox(changes_with_payload: DataFrame, domain: str = "example.org", *extra: str) -> DataFrame:
    """One notification row per change, with any ``extra`` columns; nothing is sent."""
    ids = F.array("requestor", "client_sponsor_id", "alt_contact_id")
    recipients = F.array_sort(F.array_distinct(F.transform(
        F.filter(ids, lambda x: x.isNotNull() & (x != "")), lambda x: F.concat(x, F.lit("@" + domain)))))
    return changes_with_payload.select(
        "uuid", "fetched_at", "status", "next_status", slug(F.col("status"), "_task").alias("template_key"),
        recipients.alias("recipients"), "project_name", "priority", "requested_date", "estimate_type", *extra)


def latest_state(changes: DataFrame) -> DataFrame:
    """The stored status per uuid after the changes: the last change wins."""
    last = F.max_by(F.struct("status", "fetched_at"), F.struct("fetched_at", "status"))
    return changes.groupBy("uuid").agg(last.alias("_l")).select(
        "uuid", F.col("_l.status").alias("status"), F.col("_l.fetched_at").alias("changed_at"))


def upsert(state: DataFrame | None, updates: DataFrame, key: str = "uuid") -> DataFrame:
    """Insert-or-replace by key: rows of ``updates`` replace stored rows."""
    if state is None:
        return updates
    return state.join(updates.select(key), key, "left_anti").unionByName(updates)


def run_status_feed(records: DataFrame, state_root: str, outbox_root: str,
                    domain: str = "example.org") -> DataFrame:
    """One poll of the status feed: find changes against the stored status,
    append their outbox rows, and upsert the stored status as a new snapshot
    (the snapshot being read is never overwritten).  A rerun over the same
    polls finds no new change.  Returns the changes found.  The outbox table also
    keeps each change's previous status."""
    spark = records.sparkSession
    state = read_latest_snapshot(spark, state_root)
    payloads = request_payloads(complete_requests(records))
    changes = status_changes(payloads, state)
    changes = changes.persist()
    batch = uuidlib.uuid4().hex
    outbox(changes, domain, "previous_status").write.parquet(f"{outbox_root}/run={batch}")
    write_snapshot(upsert(state, latest_state(changes)), state_root)
    result = changes.select(*CHANGE_COLUMNS)
    return result


# ---- table-folder entry points -------------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_records")


def run_complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_requests(_records(spark, data_dir))


def run_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_payloads(complete_requests(_records(spark, data_dir)))


def _poll(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Poll the folder's request records into their stored tables, which every
    run over the same folder shares; returns the outbox and the status table."""
    base = f"{job_dir(spark, 'status_feed')}/{input_tag(data_dir)}"
    run_status_feed(_records(spark, data_dir), f"{base}/state", f"{base}/outbox")
    return spark.read.parquet(f"{base}/outbox").drop("run"), read_latest_snapshot(spark, f"{base}/state")


def run_status_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All changes stored so far, after one more poll."""
    return _poll(spark, data_dir)[0].select(*CHANGE_COLUMNS)


def run_request_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return _poll(spark, data_dir)[0].drop("previous_status")


def run_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _poll(spark, data_dir)[1]


def run_listed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    manifest = read_table(spark, data_dir, "labels").select("doc_id")
    return docs.join(manifest, "doc_id", "left_semi")


# ---- DuckDB statements of the same results, used by the tests ---------------

_KNOWN = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)

COMPLETE_REQUESTS_SQL = f"""
SELECT uuid, fetched_at, main['external_status'] AS status, main, extra FROM request_records
WHERE main IS NOT NULL AND extra IS NOT NULL AND len(extra) > 0
  AND main['external_status'] IN ({_KNOWN})
"""


def _form_sql(schema: str, key: str, default: str) -> str:
    hits = f"list_filter(extra, lambda e: e.schema = '{schema}' AND cardinality(e.payload) > 0)"
    return f"coalesce(({hits})[-1].payload[{key!r}], '{default}')"


def _payload_sql() -> str:
    cols = ["uuid", "fetched_at", "status",
            "coalesce(main['requestor_id'], main['requestor'], '') AS requestor",
            "coalesce(main['client_sponsor_id'], '') AS client_sponsor_id",
            "coalesce(main['alt_contact_id'], '') AS alt_contact_id",
            f"coalesce(main['name_of_request'], '{MISSING}') AS project_name",
            f"coalesce(main['priority'], '{MISSING}') AS priority",
            f"coalesce(main['project_category'], '{MISSING}') AS project_category",
            f"coalesce(main['updated_date'], '{MISSING}') AS requested_date"]
    for schema, fields in FORM_FIELDS.items():
        for out, key, default in fields:
            cols.append(f"{_form_sql(schema, key, default)} AS {out}")
    return f"SELECT {', '.join(cols)} FROM ({COMPLETE_REQUESTS_SQL})"


REQUEST_PAYLOADS_SQL = _payload_sql()

_NEXT = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in NEXT_STATUS.items())

_CHANGES_SQL = f"""
WITH p AS ({REQUEST_PAYLOADS_SQL}),
m AS (SELECT *, lag(status) OVER (PARTITION BY uuid ORDER BY fetched_at, status) AS previous_status FROM p),
c AS (SELECT *, CASE status {_NEXT} END AS next_status FROM m
      WHERE previous_status IS NULL OR previous_status <> status)
"""

STATUS_FEED_JOB_SQL = _CHANGES_SQL + "SELECT uuid, fetched_at, status, previous_status, next_status FROM c"

REQUEST_OUTBOX_SQL = _CHANGES_SQL + """
SELECT uuid, fetched_at, status, next_status,
       lower(replace(status, ' ', '_')) || '_task' AS template_key,
       list_sort(list_distinct(list_transform(
         list_filter([requestor, client_sponsor_id, alt_contact_id], lambda x: x IS NOT NULL AND x <> ''),
         lambda x: x || '@example.org'))) AS recipients,
       project_name, priority, requested_date, estimate_type
FROM c
"""

REQUEST_STATE_SQL = _CHANGES_SQL + """
SELECT uuid, arg_max(status, (fetched_at, status)) AS status, max(fetched_at) AS changed_at
FROM c GROUP BY uuid
"""

LISTED_DOCUMENTS_SQL = """
SELECT * FROM documents WHERE doc_id IN (SELECT doc_id FROM labels WHERE doc_id IS NOT NULL)
"""
