"""Input and output locations for the built-in jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flatwise.runtime.storage import scratch_path

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF_KEY = "spark.flatwise.outputDir"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def output_dir(spark: SparkSession, job_name: str) -> str:
    """Return the job's directory under the output root, or a new scratch path if no root is set."""
    root = spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    path = f"{root.rstrip('/')}/{job_name}" if root else scratch_path(spark, job_name)
    logger.info("%s writes to %s", job_name, path)
    return path
