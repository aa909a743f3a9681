"""Manifest-based commits: task output files become visible only once a manifest lists them.

Each task writes to a temporary name and renames the file when it is complete. The manifest is
committed after all tasks succeed, so readers never see partial output from a failed task or job.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.session import get_shuffle_partitions
from fieldlore.sources.folders import Folder
from fieldlore.sources.tasks import resolve_task_folder

MANIFEST = "manifest"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the path that tasks use to write to ``folder``, which must not have a manifest yet."""
    if Folder(spark, folder).exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds a finished write")
    return resolve_task_folder(spark, folder)


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Commit ``files`` as the folder's manifest in a single rename and return the stored copy."""
    output_folder = Folder(files.sparkSession, folder)
    with output_folder.drafting(MANIFEST) as staging_path:
        files.write.parquet(staging_path)
    return files.sparkSession.read.schema(files.schema).parquet(
        f"{output_folder.path}/{MANIFEST}"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's manifest, repartitioned evenly across the tasks that will open the files."""
    return spark.read.parquet(f"{folder}/{MANIFEST}").repartition(
        get_shuffle_partitions(spark)
    )
