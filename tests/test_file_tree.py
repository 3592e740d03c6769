"""Files of a folder tree are written whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tubetally import jobs
from tubetally.plans import training_folders
from tubetally.sources.file_tree import write_files


def tree(folder):
    return {
        os.path.relpath(os.path.join(top, name), folder): open(os.path.join(top, name), "rb").read()
        for top, _, names in os.walk(folder) for name in names if not name.endswith(".crc")
    }


def test_training_folders_hold_the_dataset(spark, tmp_path):
    def read(name):
        return spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")

    dataset = jobs.export_training_dataset(spark, data_dir("sf0.01"))
    training_folders.write_training_folders(read("photos"), dataset, read("pipe_classes"), str(tmp_path / "new"))
    written = tree(tmp_path / "new")
    contents = {row.image_id: bytes(row.content) for row in read("photos").select("image_id", "content").collect()}
    expected = {row.image_path: contents[row.image_id] for row in dataset.collect()}
    expected |= {row.label_path: row.label_text.encode() for row in dataset.where("label_path is not null").collect()}
    data = written.pop("data.yaml").decode().splitlines()
    assert written == expected and len(expected) > 20
    assert data[:5] == ["train: train/images", "val: valid/images", "test: test/images", "nc: 7", "names:"]
    assert data[5] == '  0: "TYPE 1 - P05"' and len(data) == 12


def test_failed_job_leaves_no_files(spark, tmp_path):
    rows = spark.range(40, numPartitions=4).select(F.format_string("a/b/%d", "id").alias("path"), F.lit(b"x").alias("content"))
    broken = rows.withColumn("path", F.when(F.col("path") == "a/b/33", "../out").otherwise(F.col("path")))
    with pytest.raises(Exception, match="not a path below"):
        write_files(broken, str(tmp_path / "t"))
    assert os.listdir(tmp_path / "t") == []
    write_files(rows, str(tmp_path / "t"))
    assert tree(tmp_path / "t") == {f"a/b/{i}": b"x" for i in range(40)}
    with pytest.raises(FileExistsError):
        write_files(rows, str(tmp_path / "t"))


def test_a_repeated_task_leaves_each_file_once(tmp_path):
    import pyarrow as pa

    from tubetally.sources.file_tree import FileTreeWriter

    writer = FileTreeWriter(str(tmp_path))
    batch = pa.RecordBatch.from_pydict({"path": ["x/1", "x/2"], "content": [b"one", b"two"]})
    lost = writer.write(iter([batch.slice(0, 1)]))
    assert lost.files == 1
    writer.commit([writer.write(iter([batch]))])
    assert tree(tmp_path) == {"x/1": b"one", "x/2": b"two"} and os.listdir(tmp_path) == ["x"]
