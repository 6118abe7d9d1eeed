"""Read job lists from Parquet tables of any size or from small handwritten JSON files."""

from pyspark.sql import DataFrame, SparkSession

JOB_SCHEMA = "job_id bigint, job_class string, args array<string>"

_DOCUMENT_SCHEMA = "jobs array<struct<id bigint, class string, args array<string>>>"


def read_job_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a job list as `job_id, job_class, args` rows.

    A `.json` file contains `{"jobs": [{"class": "--simulate", "args": [...]}, ...]}`. A missing `id`
    defaults to the job's 1-based position. Any other path is read as Parquet.
    """
    if not path.endswith(".json"):
        return spark.read.schema(JOB_SCHEMA).parquet(path)
    document = spark.read.json(
        path,
        schema=_DOCUMENT_SCHEMA,
        multiLine=True,
        allowComments=True,
        mode="FAILFAST",
    )
    jobs = document.selectExpr("posexplode(jobs) AS (position, job)").selectExpr(
        "coalesce(job.id, position + 1) AS job_id", "job.class AS job_class", "job.args"
    )
    if duplicate := jobs.groupBy("job_id").count().filter("count > 1").first():
        raise ValueError(
            f"{path} has {duplicate['count']} jobs with the id {duplicate.job_id}"
        )
    return jobs
