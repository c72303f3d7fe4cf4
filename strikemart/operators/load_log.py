"""Build per-document audit records and reports over the load log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, lit, struct, when

from strikemart.functions.aggregates import sum_where
from strikemart.functions.json_text import json_string, parse_object
from strikemart.functions.labels import first_match
from strikemart.operators.documents import count_document_entries
from strikemart.operators.merge import is_late, with_high_water_mark
from strikemart.operators.skew import aggregate_with_medians

LOAD_KEY = ["source_name", "target_table", "run_date", "ticker"]

_STATUS_COUNTS = {
    "succeeded": "SUCCESS",
    "failed": "FAILED",
    "running": "RUNNING",
    "skipped": "SKIPPED",
}


def ingestion_audit(documents: DataFrame, existing_quotes: DataFrame) -> DataFrame:
    """Return each document's daily load outcome, given the quotes stored before the load.

    Malformed documents are 'FAILED', late-arriving ones 'SKIPPED', and all others 'SUCCESS'.
    """
    is_malformed = col("symbols").isNull()
    status = first_match(
        {"FAILED": is_malformed, "SKIPPED": is_late("pull_date")}, "SUCCESS"
    )
    errors = {
        "the document has no payload": ~col("has_payload"),
        "the payload is not a JSON object with an array at data.options": is_malformed,
    }
    return with_high_water_mark(
        count_document_entries(documents), existing_quotes, "pull_date"
    ).select(
        "doc_id",
        "ticker",
        col("provider").alias("source_name"),
        lit("chain").alias("target_table"),
        col("pull_date").alias("run_date"),
        status.alias("run_status"),
        when(status == "SUCCESS", col("symbols")).otherwise(0).alias("rows_ingested"),
        first_match(errors).alias("error_message"),
    )


def with_ticker(log: DataFrame) -> DataFrame:
    """Extract `ticker` from `config_json`, or null if it is missing or not a JSON string."""
    config = parse_object(col("config_json"), "ticker variant")
    parsed = log.withColumn("ticker", config["ticker"])
    return parsed.withColumn("ticker", json_string(col("ticker")))


def build_step_log(log: DataFrame, marts: Mapping[str, str]) -> DataFrame:
    """Return one row per named step reached by each daily run, for each {job: mart} in `marts`.

    Runs are numbered from 1 per mart by start time. A killed run has an incomplete step.
    """
    mart = first_match({name: col("source_name") == job for job, name in marts.items()})
    config = parse_object(col("config_json"), "run string, step string")
    records = (
        log.filter(col("source_name").isin(*marts))
        .withColumns({"mart": mart, "run": config["run"], "step": config["step"]})
        .withColumn(
            "run_start", F.min("started_at").over(Window.partitionBy("mart", "run"))
        )
    )
    run_no = dense_rank().over(Window.partitionBy("mart").orderBy("run_start", "run"))
    return (
        records.withColumn("run_no", run_no)
        .dropna(subset="step")
        .select(
            *"mart run_no step run_status rows_ingested".split(),
            col("completed_at").isNotNull().alias("completed"),
            "error_message",
        )
    )


def load_retry_plan(log: DataFrame) -> DataFrame:
    """Return loads with no successful or skipped attempt, along with their latest attempt."""
    last_attempt = F.max(struct("started_at", "job_id", "run_status", "error_message"))
    loads = (
        with_ticker(log)
        .groupBy(*LOAD_KEY)
        .agg(
            count("*").alias("attempts"),
            last_attempt["job_id"].alias("last_job_id"),
            last_attempt["run_status"].alias("last_status"),
            last_attempt["error_message"].alias("last_error"),
            count_if(col("run_status").isin("SUCCESS", "SKIPPED")).alias("finished"),
        )
    )
    return loads.filter(col("finished") == 0).drop("finished")


def load_health(log: DataFrame, timeout_sec: int = 600) -> DataFrame:
    """Summarise load statuses, row counts, durations and timeouts per day, source and target."""
    status = col("run_status")
    duration = col("run_duration_sec")
    known_status_count = count_if(status.isin(*_STATUS_COUNTS.values()))
    group_keys = ["run_date", "source_name", "target_table"]
    health = aggregate_with_medians(
        log,
        group_keys,
        {"median_duration_sec": "run_duration_sec"},
        count("*").alias("runs"),
        *[
            count_if(status == code).alias(name)
            for name, code in _STATUS_COUNTS.items()
        ],
        (count("*") - known_status_count).alias("other_status"),
        sum_where(status == "SUCCESS", "rows_ingested").alias("rows_ingested"),
        F.max(duration).alias("max_duration_sec"),
        count_if(duration >= timeout_sec).alias("timed_out"),
    )
    counts = ["runs", *_STATUS_COUNTS, "other_status", "rows_ingested"]
    return health.select(
        *group_keys, *counts, "median_duration_sec", "max_duration_sec", "timed_out"
    )
