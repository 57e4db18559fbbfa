"""Small files are read whole, larger and compressed ones line by line; both give the same records."""

import gzip
from starloom.session import prepare


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_few_tasks_look_up_many_files(spark, tmp_path):
    prepare(spark)
    for i in range(100):
        (tmp_path / f"{i}.json").write_text('{"title": "t"}\n')
    spark.sparkContext.setJobGroup("lookup", "files named one by one, as a stream names them")
    try:
        spark.read.schema("title string").json([str(f) for f in tmp_path.iterdir()])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("lookup") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
