"""Table updates are atomic, and a process only deletes files it created."""

import os
import shutil
import time
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fleetlake.functions.times import HOUR, now
from fleetlake.schemas import READING
from fleetlake.storage import transaction
from fleetlake.storage.files import HadoopFileSystem
from fleetlake.storage.scratch import drop_materialized, materialize, get_shared_dir
from fleetlake.storage.tables import Table
from tests.rows import at, values

UNKEYED_TABLE = Table("plain", READING, "time")
KEYED_TABLE = replace(UNKEYED_TABLE, name="keyed", key=("time", "vehicle_id"))


def drop_unkeyed_segments(tx):
    tx.drop(tx.segments(UNKEYED_TABLE))


def test_remove_own_never_deletes_caller_provided_dir(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    owned_dir = fs.new_folder(str(tmp_path), "own-")
    assert not fs.remove_own(str(tmp_path))
    assert not fs.remove_own(f"{owned_dir}/..")
    assert fs.remove_own(owned_dir)
    assert tmp_path.exists() and not list(tmp_path.iterdir())


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(0, 3, 1, 1))
    fs = HadoopFileSystem(spark)
    (path,) = materialized_df.inputFiles()
    assert fs.qualify(path).startswith(fs.qualify(get_shared_dir(spark)))
    drop_materialized(materialized_df)
    assert not fs.names(path.rpartition("/")[0])


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///shared"
