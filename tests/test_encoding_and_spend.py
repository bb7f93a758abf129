"""Vocabulary, one-hot flags and the spending-ratio variants."""

from __future__ import annotations

import pytest
from support import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from fraudspark.functions.calendar import TRANSACTION_CALENDAR_FEATURES_SQL
from fraudspark.operators import encoding, featurizer, spend
from fraudspark.plans import features

# Made-up payments from the edge-case table: NULL category, NULL amount,
# a zero-mean category and one category per block boundary.
EDGE = [
    (1, "2024-01-05 22:59:59", "grocery_pos", 10.0, "1995-12-31"),
    (2, "2024-01-05 23:00:00", "grocery_pos", 30.0, "1994-12-31"),
    (3, "2024-01-06 00:00:00", "gas_transport", 50.0, "1974-06-15"),
    (4, "2024-01-07 03:59:59", "gas_transport", 150.0, "1973-06-15"),
    (5, "2024-01-08 04:00:00", "grocery_pos", 80.0, None),
    (6, None, "grocery_pos", None, "1980-01-01"),
    (7, "2024-01-09 12:00:00", "misc", 0.0, "1980-01-01"),
    (8, "2024-01-09 13:00:00", None, 20.0, "1980-01-01"),
]
W1 = {1: 0.25, 2: 0.75, 3: 0.5, 4: 1.5, 5: 2.0, 6: None, 7: None, 8: None}
W2 = {1: 0.5, 2: 1.5, 3: 0.5, 4: 1.5, 5: 1.0, 6: None, 7: None, 8: None}


def _edge(spark):
    return spark.createDataFrame(
        EDGE, "txn_id long, trans_date_trans_time string, category string, amt double, dob string")


def test_vocabulary_and_flags(spark):
    df = _edge(spark)
    vocab = encoding.vocabulary(df)
    assert vocab == ["gas_transport", "grocery_pos", "misc"]
    flags = {r.txn_id: r.category_flags for r in encoding.one_hot(df, vocab).collect()}
    assert flags[1] == [1, 0] and flags[7] == [0, 1]
    assert flags[3] == flags[4] == flags[8] == [0, 0]


def test_vocabulary_is_exact_and_code_point_ordered(spark):
    # Made-up variants: case, trailing space and an accent are distinct values.
    df = spark.createDataFrame([("b",), ("B",), ("b ",), ("é",), ("a",), (None,)], "category string")
    assert encoding.vocabulary(df) == ["B", "a", "b", "b ", "é"]


def test_observed_flags_align_to_training(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "category string")
    test = spark.createDataFrame([(1, "c"), (2, "z"), (3, None), (4, "a"), (5, "b")],
                                 "txn_id long, category string")
    layout = encoding.vocabulary(train)[1:]
    observed, values = encoding.one_hot_observed(test)
    assert values == ["a", "b", "c", "z"]
    aligned = encoding.align_flags(observed, values, layout)
    direct = encoding.one_hot(test, encoding.vocabulary(train))
    assert rows_of(aligned.select("txn_id", "category_flags")) == \
        rows_of(direct.select("txn_id", "category_flags"))


def test_spend_ratios_on_edges(spark):
    df = _edge(spark)
    w1 = {r.txn_id: r.atm_to_cat_avg_ratio for r in spend.spend_ratio_within_input(df).collect()}
    assert w1 == pytest.approx(W1)
    w2 = spend.spend_ratio_by_batch(df, batch_rows=4).collect()
    assert {r.txn_id: r.atm_to_cat_avg_ratio for r in w2} == pytest.approx(W2)
    assert {r.txn_id: r.batch_no for r in w2} == {i: (i - 1) // 4 for i in range(1, 9)}


def test_batch_ratio_with_one_block_equals_within_input(spark):
    df = _edge(spark)
    one_block = {r.txn_id: r.atm_to_cat_avg_ratio for r in spend.spend_ratio_by_batch(df, 100).collect()}
    assert one_block == pytest.approx(W1)


def test_batch_ratio_splits_copies_across_blocks(spark):
    # Made-up copies: key 2 appears three times and straddles the block edge.
    rows = [(1, "x", 10.0), (2, "x", 20.0), (2, "x", 20.0), (2, "x", 20.0), (3, "x", 60.0)]
    df = spark.createDataFrame(rows, "txn_id long, category string, amt double")
    got = sorted((r.txn_id, r.batch_no, round(r.atm_to_cat_avg_ratio, 6))
                 for r in spend.spend_ratio_by_batch(df, batch_rows=2).collect())
    # Rows 1-2 (10, 20) mean 15; rows 3-4 (20, 20) mean 20; row 5 alone.
    assert got == [(1, 0, round(10 / 15, 6)), (2, 0, round(20 / 15, 6)), (2, 1, 1.0),
                   (2, 1, 1.0), (3, 2, 1.0)]


def test_featurizer_matches_edges_and_survives_reload(spark, tmp_path):
    df = _edge(spark).withColumn("is_fraud", F.lit(0))
    model = featurizer.fit_features(df)
    assert model.getVocabulary() == ["gas_transport", "grocery_pos", "misc"]
    path = str(tmp_path / "state")
    model.write().overwrite().save(path)
    again = featurizer.PaymentFeaturesModel.load(path)
    a = rows_of(features.featurize(model, df))
    b = rows_of(features.featurize(again, df))
    assert a == b
    got = {r.txn_id: r for r in features.featurize(model, df).collect()}
    assert got[5].age is None and got[6].is_night == 0 and got[7].atm_to_cat_avg_ratio is None


SQL_CASES = [
    (features.category_vocabulary, encoding.CATEGORY_VOCABULARY_SQL),
    (features.unseen_test_categories, encoding.UNSEEN_TEST_CATEGORIES_SQL),
    (features.one_hot_categories, encoding.ONE_HOT_CATEGORIES_SQL),
    (features.one_hot_observed_categories, encoding.ONE_HOT_OBSERVED_CATEGORIES_SQL),
    (features.align_observed_flags_to_training, encoding.ALIGN_OBSERVED_FLAGS_TO_TRAINING_SQL),
    (features.category_spend_means, spend.CATEGORY_SPEND_MEANS_SQL),
    (features.spend_ratio_within_input, spend.SPEND_RATIO_WITHIN_INPUT_SQL),
    (features.spend_ratio_vs_training_means, spend.SPEND_RATIO_VS_TRAINING_MEANS_SQL),
    (features.spend_ratio_by_batch, spend.SPEND_RATIO_BY_BATCH_SQL),
    (features.holdout_features, featurizer.HOLDOUT_FEATURES_SQL),
    (features.build_training_features, featurizer.BUILD_TRAINING_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_job_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(job(spark, path)) == sql_rows(duck(path), sql)


def test_calendar_features_match_sql(spark, odd):
    assert rows_of(features.transaction_calendar_features(spark, odd)) == \
        sql_rows(duck(odd), TRANSACTION_CALENDAR_FEATURES_SQL)


def test_input_helpers(spark):
    df = _edge(spark).withColumn("is_fraud", F.lit(1)).withColumn("flag", F.lit(True))
    assert featurizer.select_inputs(df, keep=["txn_id"]).columns == \
        ["txn_id", "amt", "trans_date_trans_time", "category", "dob", "is_fraud"]
    assert "dob" not in featurizer.drop_raw(df).columns
    assert dict(featurizer.booleans_to_int(df).dtypes)["flag"] == "int"


def test_feature_csv_has_one_column_per_flag(spark, tmp_path):
    df = _edge(spark).withColumn("is_fraud", F.lit(0))
    model = featurizer.fit_features(df)
    path = str(tmp_path / "features_csv")
    features.write_features(features.featurize(model, df), path, model, fmt="csv")
    back = spark.read.option("header", True).option("inferSchema", True).csv(path)
    assert back.columns[-2:] == ["category_grocery_pos", "category_misc"]
    got = {r.txn_id: (r.category_grocery_pos, r.category_misc) for r in back.collect()}
    assert got[1] == (1, 0) and got[7] == (0, 1) and got[8] == (0, 0)
