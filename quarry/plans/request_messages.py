"""The messages that status changes call for: an update to the people of the
request, and a summary to the team for every accepted one.  Texts come from a
template table.  Messages are only written; nothing is sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import slug
from quarry.plans.requests import (KNOWN_STATUSES, MISSING, PAYLOAD_COLUMNS, REQUEST_PAYLOADS_SQL, complete_requests, outbox,
                                   request_payloads, status_changes)
from quarry.session import input_tag, job_dir
from quarry.sources.snapshots import write_snapshot
from quarry.sources.tables import read_table

TEAM = "team@example.org"
SUMMARY = "summary"
DEFAULT_BODY = "Project {project_name}: {status}"
MESSAGE_COLUMNS = ["uuid", "fetched_at", "kind", "recipients", "cc", "template_key", "subject", "body"]


def default_templates(spark: SparkSession) -> DataFrame:
    """(template_key, body) for the summary and every known status."""
    statuses = spark.createDataFrame([(s,) for s in KNOWN_STATUSES], "status string").select(slug(F.col("status"), "_task").alias("template_key"))
    return statuses.union(spark.createDataFrame([(SUMMARY,)], "template_key string")).withColumn("body", F.lit(DEFAULT_BODY))


def filled(template: Column, columns: list[str]) -> Column:
    """``template`` with each {name} of ``columns`` replaced by that column.

    The template is cut into placeholders and the text between them first, so
    braces inside values are never read as placeholders."""
    values = F.create_map(*[x for c in columns for x in (F.lit("{" + c + "}"), F.coalesce(F.col(c).cast("string"), F.lit("")))])
    names = "|".join(columns)
    pieces = F.regexp_extract_all(template, F.lit(r"(?s)\{(?:" + names + r")\}|(?:(?!\{(?:" + names + r")\}).)+"), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(values, p), p)), "")


def request_messages(records: DataFrame, templates: DataFrame, team: str = TEAM) -> DataFrame:
    """One 'update' per status change and one 'summary' per change to Accepted.

    ``templates`` (template_key, body) has one row per key; a message whose key
    has none gets a null body (see :func:`missing_templates`)."""
    complete = complete_requests(records)
    place = [F.coalesce(F.col("main")[key], F.lit(MISSING)).alias(name) for key, name in (("primary_location", "location"), ("fde_id", "fde_id"))]
    changes = status_changes(request_payloads(complete, *place))
    others = [c for c in (*PAYLOAD_COLUMNS, "location", "fde_id") if c not in ("uuid", "fetched_at", "status", "project_name", "priority", "requested_date", "estimate_type")]
    sent = outbox(changes, "example.org", *others)
    update = F.struct(F.lit("update").alias("kind"), F.col("recipients"), F.lit(team).alias("cc"), F.col("template_key"),
                      F.concat(F.lit("Updated Project Estimate Status for "), "project_name").alias("subject"))
    summary = F.struct(F.lit(SUMMARY).alias("kind"), F.array(F.lit(team)).alias("recipients"), F.lit(None).cast("string").alias("cc"),
                       F.lit(SUMMARY).alias("template_key"),
                       F.concat(F.lit("Estimate Form - "), F.concat_ws(" ", "project_category", "location", "fde_id")).alias("subject"))
    kinds = F.when(F.col("status") == "Accepted", F.array(update, summary)).otherwise(F.array(update))
    messages = sent.select(*PAYLOAD_COLUMNS, F.explode(kinds).alias("m")).select(*PAYLOAD_COLUMNS, "m.*")
    bodies = templates.select("template_key", F.col("body").alias("_template"))
    return messages.join(bodies, "template_key", "left").withColumn("body", filled(F.col("_template"), PAYLOAD_COLUMNS)).select(MESSAGE_COLUMNS)


def missing_templates(messages: DataFrame) -> DataFrame:
    """Template keys without a template and the number of messages that lack a body for it."""
    return messages.filter("body IS NULL").groupBy("template_key").agg(F.count(F.lit(1)).alias("n_messages"))


def write_messages(records: DataFrame, out_dir: str, templates: DataFrame | None = None, team: str = TEAM) -> DataFrame:
    """Write the messages, and the keys that lack a template, as new snapshots; returns the messages."""
    spark = records.sparkSession
    messages = request_messages(records, default_templates(spark) if templates is None else templates, team)
    written = spark.read.parquet(write_snapshot(messages, f"{out_dir}/messages"))
    write_snapshot(missing_templates(written), f"{out_dir}/missing_templates")
    return written


def run_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_messages(read_table(spark, data_dir, "request_records"), f"{job_dir(spark, 'request_messages')}/{input_tag(data_dir)}")


# ---- DuckDB statement of the same result, used by the tests ------------------

REQUEST_MESSAGES_SQL = f"""
WITH p AS ({REQUEST_PAYLOADS_SQL.replace("SELECT uuid,", "SELECT main, uuid,", 1)}),
m AS (SELECT *, lag(status) OVER (PARTITION BY uuid ORDER BY fetched_at, status) AS previous_status FROM p),
c AS (SELECT * FROM m WHERE previous_status IS NULL OR previous_status <> status)
SELECT uuid, fetched_at, 'update' AS kind,
       list_sort(list_distinct(list_transform(list_filter([requestor, client_sponsor_id, alt_contact_id], lambda x: x <> ''),
                                              lambda x: x || '@example.org'))) AS recipients,
       '{TEAM}' AS cc, lower(replace(status, ' ', '_')) || '_task' AS template_key,
       'Updated Project Estimate Status for ' || project_name AS subject, 'Project ' || project_name || ': ' || status AS body
FROM c
UNION ALL
SELECT uuid, fetched_at, 'summary', ['{TEAM}'], NULL, 'summary',
       'Estimate Form - ' || project_category || ' ' || coalesce(main['primary_location'], '{MISSING}') || ' ' || coalesce(main['fde_id'], '{MISSING}'),
       'Project ' || project_name || ': ' || status
FROM c WHERE status = 'Accepted'
"""
