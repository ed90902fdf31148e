"""Tables that can be replaced while they are being read.

Every replacement is a new folder beside the earlier ones, and a list of versions names
the current one. A version is listed once it is written in full, so a run that dies half
way leaves the table as it was. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS_SCHEMA = "number long, folder string"


def _last_version(spark: SparkSession, root: str):
    try:
        return spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root}/versions").orderBy("number", ascending=False).first()
    except Exception as err:  # nothing was ever written here
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table at ``root``, or None before the first."""
    last = _last_version(spark, root)
    return spark.read.parquet(f"{root}/{last['folder']}") if last else None


def replace_table(rows: DataFrame, root: str) -> DataFrame:
    """Make ``rows``, which may come from the table itself, its current version."""
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    last = _last_version(spark, root)
    rows.write.parquet(f"{root}/{folder}")
    number = last["number"] + 1 if last else 1
    spark.createDataFrame([(number, folder)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/{folder}")
