"""Files that arrive: each is landed once and archived, and a broken-off run loses nothing.  All rows are made up."""

import datetime as dt
import tempfile
from martwright.sources.files import CSV_WRITE_OPTIONS, list_files, move_file
from tests.builders import  text_schema

COLUMNS = ["a", "b"]


def drop(spark, rows, columns, path):
    """One header CSV file at ``path``."""
    parts = tempfile.mkdtemp(prefix="martwright-parts-") + "/csv"
    spark.createDataFrame(rows, text_schema(columns)).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(parts)
    move_file(spark, list_files(spark, parts, "*.csv")[0], path)


def test_many_folders_are_listed_in_few_tasks(spark):
    root, context = tempfile.mkdtemp(prefix="martwright-list-"), spark.sparkContext
    spark.range(40).selectExpr("id", "id AS folder").coalesce(1).write.partitionBy("folder").csv(f"{root}/in")
    context.setJobGroup("listing", "")
    try:
        assert len(list_files(spark, f"{root}/in", "*.csv")) == 40
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
        assert max(s.numTasks for s in stages if s) <= 2 * context.defaultParallelism
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
