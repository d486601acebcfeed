"""Tests for CSV files split across many tasks. All files, including corrupt ones, are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from flatwise.runtime import filesystem
from flatwise.runtime.session import session_settings
from flatwise.sources.sinks import write_single_csv


def with_split_size(spark, n_bytes):
    settings = {
        "maxPartitionBytes": n_bytes,
        "openCostInBytes": 0,
        "maxPartitionNum": 16,
    }
    return session_settings(
        spark, {f"spark.sql.files.{k}": str(v) for k, v in settings.items()}
    )


@pytest.mark.parametrize("n_rows, is_mounted", [(500, True), (500, False), (0, True)])
def test_writes_partitions_to_single_file_in_order(
    spark, tmp_path, monkeypatch, n_rows, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(filesystem, "_mounted", lambda *_: None)
    df = spark.range(n_rows, numPartitions=12).withColumn("text", lit('ỷ "a",\nb'))
    path = tmp_path / "one file.csv"
    write_single_csv(df, str(path))
    records = "".join(f'{n},"ỷ ""a"",\nb"\n' for n in range(n_rows))
    assert path.read_bytes() == f"id,text\n{records}".encode()
