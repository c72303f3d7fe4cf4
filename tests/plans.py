"""Helpers for collecting shuffle metrics from executed queries."""

import uuid


def query_shuffle_row_counts(df):
    """Execute the query and return the number of rows written by each shuffle."""

    def iter_shuffle_row_counts(plan):
        node_name = plan.nodeName()
        if node_name == "Exchange":
            yield plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name.endswith("QueryStage"):
            yield from iter_shuffle_row_counts(plan.plan())
        for index in range(plan.children().size()):
            yield from iter_shuffle_row_counts(plan.children().apply(index))

    df.collect()
    return list(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def measure_shuffle_row_counts(spark, action):
    """Run `action` and return shuffle rows written per stage, across all its queries and writes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in sorted(stage_ids)
    ]
