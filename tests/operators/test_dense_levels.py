import pytest

from tallyworks.operators import encoding


def test_exceeding_max_dense_levels_reports_highest_cardinality_column(
    spark, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_DENSE_LEVELS", 50)
    df = spark.range(50).selectExpr("string(id % 2) AS side", "string(id) AS seat")

    assert len(encoding.OneHotEncoder.fit(df, ["seat"]).names) == 49
    with pytest.raises(ValueError, match="50 of them in seat; use SparseOneHot"):
        encoding.OneHotEncoder.fit(df, ["side", "seat"])
