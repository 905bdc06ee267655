import json
from collections import Counter

import pytest

from tallyworks.operators import encoding
from tallyworks.operators.preparation import (
    ColumnRoles,
    FittedPreprocessor,
    prepare_features,
)
from tallyworks.operators.scaling import standard_scale
from tallyworks.operators.splitting import (
    assign_folds,
    assign_exact_split_and_folds,
    split_dataset,
)
from tallyworks.plans.students.inputs import load_preparation, save_preparation
from tallyworks.sources.store import latest_release, publish
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan

ROLES = ColumnRoles(
    "id", "y", numeric=["x"], ordinal=["grade"], nominal=["kind"], capped=["x", "y"]
)


@pytest.fixture
def raw(spark):
    columns = (
        "id",
        "id * id AS x",
        "string(id % 3) AS grade",
        "string(id % 4) AS kind",
        "id AS y",
    )
    return spark.range(200).selectExpr(*columns)


def test_impute_mode_breaks_ties_by_smallest_value_and_skips_all_null_columns(frame):
    df = frame(
        "text string, number int, empty string",
        [("b", 10, None), ("a", 9, None)] * 2 + [(None, None, None)],
    )
    assert_rows(
        encoding.impute_mode(df, df.columns).filter("n_imputed > 0"),
        [("a", 9, None, 2)],
    )


def test_one_hot_drops_first_level_and_encodes_null_as_zeros(frame):
    df = encoding.one_hot(
        frame("id int, x string", enumerate(["Low", "High", "Medium", None])),
        ["x", "absent"],
    )
    assert df.columns == ["id", "x_Low", "x_Medium"]
    assert_rows(df, [(0, 1, 0), (1, 0, 0), (2, 0, 1), (3, 0, 0)])


def test_label_encode_handles_high_cardinality(spark):
    df = spark.range(50_001).selectExpr("id", "format_string('%09d', id) AS x")
    assert encoding.label_encode(df, ["x"], "id").filter("x = id").count() == 50_001


def test_one_hot_plan_avoids_per_level_expressions(spark):
    df = spark.range(2_000).selectExpr("id", "format_string('%04d', id) AS x")
    encoded_df = df.select(
        "id", encoding.OneHotEncoder.fit(df, ["x"]).indicators().alias("set")
    )
    assert physical_plan(encoded_df).count("(") < 50
    assert (
        encoded_df.filter("size(set) = 1999 AND array_position(set, 1) = id").count()
        == 2_000
    )


def test_preprocessor_saves_and_loads_high_cardinality_ordinal_encoding(
    spark, tmp_path
):
    columns = (
        "id",
        "id AS x",
        "IF(id < 60000, format_string('%05d', id), NULL) AS grade",
        "'a' AS kind",
        "id AS y",
    )
    raw_df = spark.range(60_010).selectExpr(*columns)
    with publish(spark, tmp_path) as release:
        save_preparation(release, prepare_features(raw_df, ROLES)[0])
    features_df = load_preparation(latest_release(spark, tmp_path)).transform(raw_df)
    assert features_df.filter("grade = IF(id < 60000, id, 0)").count() == 60_010


def test_fitted_label_codes_apply_to_new_data(frame):
    codes = encoding.label_codes(
        frame("x string", ["Medium", "Low", "High", "Low"]), ["x"]
    )
    new_df = frame("id int, x string", enumerate(["Medium", "medium", None]))
    assert_rows(
        encoding.label_encode(new_df, ["x"], "id", codes),
        [(0, 2), (1, None), (2, None)],
    )


def test_standard_scale_fits_on_filtered_rows_only(frame):
    df = frame(
        "x int, constant int, empty int",
        [*((x, 7, None) for x in (1, 2, 3, 4)), (100, 9, 1)],
    )
    scaled_df = standard_scale(df, df.columns, fit_on="x < 5").filter("x > 5")
    assert_rows(scaled_df, [(97.5 / 1.25**0.5, 2.0, None)])


@pytest.mark.parametrize(
    "n, sizes",
    [(6607, (4624, 992, 991)), (10, (7, 2, 1)), (4, (2, 1, 1)), (1, (0, 1, 0))],
)
def test_exact_split_and_fold_sizes(spark, n, sizes):
    rows = assign_exact_split_and_folds(spark.range(n), "id").collect()
    split_counts = Counter(row.split for row in rows)
    fold_counts = Counter(row.fold for row in rows)
    assert (split_counts["train"], split_counts["valid"], split_counts["test"]) == sizes
    assert [fold_counts[fold] for fold in range(5)] == [
        sizes[0] // 5 + (fold < sizes[0] % 5) for fold in range(5)
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_split_and_fold_assignment_is_independent_of_partitioning(spark, exact):
    repartitioned_dfs = (spark.range(300).repartition(n) for n in (1, 7))
    first_df, second_df = (
        assign_folds(split_dataset(df, "id", exact=exact), "id")
        for df in repartitioned_dfs
    )
    assert_rows(first_df, second_df.collect())


def test_preprocessor_round_trips_through_json(raw):
    preprocessor, _ = prepare_features(raw, ROLES)
    loaded = FittedPreprocessor.from_json(
        json.loads(json.dumps(preprocessor.to_json()))
    )
    assert loaded == preprocessor
    assert_rows(
        loaded.transform(raw.drop("y")), preprocessor.transform(raw).drop("y").collect()
    )


def test_train_only_preprocessing_does_not_leak_held_out_data(raw):
    _, features_df = prepare_features(raw, ROLES, fit_on="train")
    _, train_only_df = prepare_features(
        split_dataset(raw, "id").filter("split = 'train'"), ROLES, fit_on="train"
    )
    assert_rows(features_df.filter("split = 'train'"), train_only_df.collect())
