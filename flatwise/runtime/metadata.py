"""Read and write pipeline stage metadata in Spark ML's persistence format.

PySpark's own writer launches a job with one Python call per core to write this single JSON line.
"""

import json
import time
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.ml.util import Identifiable
from pyspark.sql import SparkSession

from flatwise.runtime.filesystem import list_dir, read_text, write_text


def _serialize_value(value: object) -> str:
    """Serialize a date, datetime or decimal as a string that Spark casts back to the same value."""
    if isinstance(value, datetime):
        return value.astimezone().isoformat()
    if isinstance(value, date | Decimal):
        return str(value)
    raise TypeError(f"A setting of type {type(value).__name__} cannot be saved")


def write_metadata(
    spark: SparkSession, path: str, stage: Identifiable, params: Mapping[str, Any]
) -> None:
    """Write the class name, UID and params of the stage saved at `path`."""
    metadata = {
        "class": f"{type(stage).__module__}.{type(stage).__name__}",
        "timestamp": round(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": stage.uid,
        "paramMap": dict(params),
        "defaultParamMap": {},
    }
    write_text(
        spark,
        f"{path}/metadata/part-00000",
        json.dumps(metadata, default=_serialize_value) + "\n",
    )


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metadata saved at `path` by `write_metadata` or any Spark ML writer."""
    for name in list_dir(spark, f"{path}/metadata"):
        if name.startswith("part-"):
            return json.loads(read_text(spark, f"{path}/metadata/{name}"))
    raise FileNotFoundError(f"No model was saved at {path}")
