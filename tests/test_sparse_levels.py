"""Tests for sparse one-hot encoding of high-cardinality columns."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer

from flatwise.models.store import load_model, save_model
from flatwise.operators import joins
from flatwise.operators.sparse_levels import SparseEncoder
from flatwise.operators.table import create_local_df
from tests.support import assert_rows_equal, get_physical_plan

SCHEMA = "x double, `a.b` string, c int"


def test_saved_encoder_encodes_known_levels_and_ignores_unseen_levels(spark, tmp_path):
    train_rows = [
        (1.0, "b", 10),
        (2.0, None, 9),
        (3.0, "", 9),
        (4.0, "B", 9),
        (5.0, "ỷ", 9),
    ]
    encoder = SparseEncoder(numbers=["x"], columns=["c", "a.b"])
    save_model(
        spark,
        encoder.fit(create_local_df(spark, train_rows, SCHEMA)),
        str(tmp_path),
        "levels",
    )
    model = load_model(spark, str(tmp_path), "levels")
    levels = [
        ("c", "10"),
        ("c", "9"),
        *(("a.b", level) for level in ("", "B", "b", "ỷ", None)),
    ]
    assert_rows_equal(
        model.tables["levels"], [(n, *level) for n, level in enumerate(levels, 1)]
    )

    test_df = create_local_df(
        spark, [(0.1, None, 10), (None, "b ", None), (2.0, "", 7)], SCHEMA
    )
    encoded_df = model.transform(test_df).select("hot_positions", model.features())
    assert "Python" not in get_physical_plan(encoded_df)
    assert encoded_df.collect() == [
        ([1, 7], SparseVector(8, {0: 0.1, 1: 1, 7: 1})),
        ([], SparseVector(8, {0: 0})),
        ([3], SparseVector(8, {0: 2, 3: 1})),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_high_cardinality_feature_encodes_to_single_column(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Skewed input: the last level accounts for a third of the rows.
    input_df = spark.range(150_000).selectExpr(
        "id", "lpad(least(id, 99999), 5, '0') AS address"
    )
    model = SparseEncoder(columns=["address"]).fit(input_df)
    encoded_df = model.transform(input_df)
    assert encoded_df.columns == ["id", "address", "hot_positions"]
    assert (
        encoded_df.filter("hot_positions = array(least(id, 99999))").count() == 150_000
    )
    (totals,) = encoded_df.select(Summarizer.sum(model.features())).first()
    assert totals.toArray().tolist() == [1] * 99_999 + [50_001]
