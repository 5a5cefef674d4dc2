"""Helper for collecting per-stage input, shuffle and spill metrics from a Spark action."""

import uuid

_SPILL_THRESHOLD_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"


def collect_stage_metrics(spark, action, sortable_rows: int | None = None) -> list:
    """Run ``action`` and return each stage's metrics. If set, ``sortable_rows`` is the row limit before a sort spills."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    if sortable_rows:
        conf.set(_SPILL_THRESHOLD_KEY, str(sortable_rows))
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
        conf.remove(_SPILL_THRESHOLD_KEY)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
    ]
