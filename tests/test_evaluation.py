import pytest
from pyspark.sql import functions as F

from moodmap.operators import evaluation

# A published confusion matrix (rows: true label) and its per-label metrics.
MATRIX = [[293970, 43401, 12564], [20855, 50214, 5337], [6086, 1484, 18547]]
METRICS = {
    0.0: (0.9160483747830396, 0.8400702987697716, 0.876415749665348),
    1.0: (0.5280181705380709, 0.6571996963589247, 0.585568933850325),
    2.0: (0.5088619402985075, 0.7101504767009994, 0.5928873971070088),
}


def test_metrics_of_published_matrix(spark):
    rows = [(float(i), float(j), MATRIX[i][j]) for i in range(3) for j in range(3)]
    confusion = spark.createDataFrame(rows, "label double, prediction double, posts long")
    got = {r.label: r for r in evaluation.class_metrics(confusion).collect()}
    for label, (p, r, f1) in METRICS.items():
        assert got[label].precision == pytest.approx(p, abs=1e-12)
        assert got[label].recall == pytest.approx(r, abs=1e-12)
        assert got[label].f1 == pytest.approx(f1, abs=1e-12)
        assert got[label].support == sum(MATRIX[int(label)])


def test_confusion_matrix_fills_zeros(spark):
    held = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    rows = {(r.label, r.prediction): r.posts for r in evaluation.confusion_matrix(held).collect()}
    assert len(rows) == 9 and sum(rows.values()) == 3 and rows[(1.0, 1.0)] == 0
    metrics = {r.label: r for r in evaluation.class_metrics(evaluation.confusion_matrix(held)).collect()}
    assert metrics[1.0].precision == 0.0 and metrics[1.0].recall == 0.0 and metrics[1.0].f1 == 0.0


def test_split_is_stable_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id").alias("post_id"),
                                  F.timestamp_seconds(F.col("id") * 7).alias("harvested_at"))
    a = {(r.post_id, r.part) for r in evaluation.train_test_split(df).collect()}
    b = {(r.post_id, r.part) for r in evaluation.train_test_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 5000
    share = sum(1 for _, p in a if p == "train") / 5000
    assert abs(share - 0.6) < 0.02
    folds = evaluation.assign_folds(df).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]
    assert all(abs(r["count"] - 5000 / 3) < 150 for r in folds)
