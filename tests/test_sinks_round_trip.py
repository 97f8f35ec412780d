"""Exact round trips of the text and table forms written by the jobs."""

import re
import tempfile
import time

from feedpulse.operators import sinks
from feedpulse.plans import ranking


def test_weights_save_and_load(spark):
    w = [0.5, -1.25, 0.0, 3e-7]
    with tempfile.TemporaryDirectory(prefix="weights-") as d:
        ranking.save_weights(ranking.weights_frame(spark, w), f"{d}/model")
        assert ranking.load_weights(spark, f"{d}/model") == w


def test_libsvm_lines_read_back_as_rows(spark):
    sample = spark.createDataFrame([("d", "i1", 1, [1, 3], [0.5, 2.0]), ("d", "i2", -1, [2], [0.001])],
                                   "did string, news_id string, label int, indices array<int>, values array<double>")
    with tempfile.TemporaryDirectory(prefix="libsvm-") as d:
        ranking.write_libsvm(sample, f"{d}/rows")
        back = spark.read.format("libsvm").option("numFeatures", "13").load(f"{d}/rows").collect()
    got = sorted((r.label, tuple(r.features.indices + 1), tuple(r.features.values)) for r in back)
    assert got == [(-1.0, (2,), (0.001,)), (1.0, (1, 3), (0.5, 2.0))]


def test_stored_leaves_no_shuffle_files(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\S*?\.data", disk.getAllFiles().mkString(" ")))
    before = shuffled()
    out = sinks.stored(spark.range(1000).repartition(3, "id"), str(tmp_path / "rows"))
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert out.count() == 1000
