import datetime
import os
import time

import pytest

from mothcast.plans import jobs
from mothcast.sources import sinks
from mothcast.streaming import changelog
from tests.conftest import data_dir


class Stopped(Exception):
    pass


def test_changelog_reports_errors_but_a_missing_folder_is_empty(spark, scratch_dir):
    assert changelog.read_batches(spark, os.path.join(scratch_dir, "none"), "a long, batch_id int").count() == 0
    broken = os.path.join(scratch_dir, "log")
    os.makedirs(f"{broken}/batch_id=0")
    with open(f"{broken}/batch_id=0/part-0.parquet", "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception):
        changelog.read_batches(spark, broken, "a long, batch_id int").collect()


def test_a_damaged_model_is_reported_not_replaced(spark, scratch_dir):
    model = os.path.join(scratch_dir, "model")
    os.makedirs(model)
    with pytest.raises(Exception):
        jobs.model_scoring(spark, data_dir("sf0.001"), model_dir=model)
    assert os.listdir(model) == []


def test_staged_results_leave_no_shuffle_files(spark):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}

    before = shuffled()
    staged = sinks.materialise(spark.range(1000).repartition(3, "id"))
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before and staged.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
