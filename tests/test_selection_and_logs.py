"""Evaluations work on labelled images only, and trainers' own logs load.

Photos, labels and log lines below are made up for the test.
"""

import numpy as np

from tubetally.functions import bmp
from tubetally.operators import result_files, training
from tubetally.plans import enhanced
from tubetally.sources.images import CLASS_ROOT

HEADER = "epoch,  time," + ",".join(training.SERIES)


def test_enhanced_evaluation_counts_the_folder_class_on_labelled_images(spark):
    class OneOfEachClass:
        """Finds one object of class 0 and one of class 1, and fails on dark images."""

        def predict(self, bgr):
            assert bgr.mean() > 100, "an image without labels reached the detector"
            return [(4, 4, 2, 2, 0.9, 0), (8, 8, 2, 2, 0.8, 1)]

    light, dark = (bmp.encode(np.full((16, 16, 3), shade, np.uint8)) for shade in (200, 0))
    photos = spark.createDataFrame(
        [(1, f"{CLASS_ROOT}/round/a.jpg", light), (2, f"{CLASS_ROOT}/round/b.jpg", light), (3, f"{CLASS_ROOT}/round/c.jpg", dark)],
        "image_id long, path string, content binary",
    )
    labels = spark.createDataFrame(
        [(f"{CLASS_ROOT}/round/a.txt", "1 .5 .5 .1 .1"), (f"{CLASS_ROOT}/round/b.txt", "1 .5 .5 .1 .1\n1 .2 .2 .1 .1")],
        "path string, text string",
    )
    classes = spark.createDataFrame([(1, "round", False)], "class_id int, class_name string, is_background boolean")
    row = enhanced.evaluate_enhanced(photos, labels, classes, OneOfEachClass()).where("class_id = 1").first()
    assert (row.total, row.correct) == (2, 1)


def test_trainer_logs_load_by_run(spark, tmp_path):
    for run, lines in {"run+one 1": ["1, 2.5" + ", 0.5" * 13, "2, 5.0" + ", nan" * 13], "two": ["1,1" + ",1" * 13, ""]}.items():
        (tmp_path / run).mkdir()
        (tmp_path / run / "results.csv").write_text("\n".join([HEADER, *lines]))
    logs = result_files.read_trainer_logs(spark, str(tmp_path))
    assert {(r.run_id, r.epoch, r.time) for r in logs.collect()} == {("run+one 1", 1, 2.5), ("run+one 1", 2, 5.0), ("two", 1, 1.0)}
    assert training.metric_history(logs).where("run_id = 'two'").first().box_loss == 1.0


def test_result_files_are_read_by_their_own_header(spark):
    header = "epoch, lr/pg0 ,train/box_loss,unknown"
    lines = [
        " ", header, "1, 1e-3 ,.5,x\r", "", "2,,nan,", "epoch,lr/pg0,train/box_loss,unknown", "1,2,-INF,y",
        "3,1,2", "3,1,2,3,4", "x,1,2,3", "4,0x1,2,3", "5,1f,2,3", "6.0,1,1,1", "99999999999,1,1,1", "7,1,2",
    ]
    files = spark.createDataFrame(
        [("runs/a", "\n".join(lines)), ("runs/b", header), ("runs/c", ""), ("runs/d", None), ("runs/e", "time\n1")],
        "path string, text string",
    ).selectExpr("path", "timestamp'2026-03-01' AS modification_time", "text")
    found = {row.epoch: row for row in result_files.import_training_results(files).collect()}
    assert set(found) == {1, 2} and {row.run_id for row in found.values()} == {"runs/a"}
    assert (found[1].lr_pg0, found[1].train_box_loss, found[1].time) == (2.0, float("-inf"), None)
    assert found[2].lr_pg0 is None and np.isnan(found[2].train_box_loss)
    rejected = result_files.rejected_result_lines(files).collect()
    assert sorted((row.path, row.line_no) for row in rejected) == [*(("runs/a", n) for n in range(8, 16)), ("runs/e", 2)]
