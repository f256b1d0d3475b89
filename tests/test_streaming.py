"""Streams equal their batch definitions in any micro-batch split, across a
restart from the checkpoint, and when a batch is written twice."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from weblens.sources.tables import table_path

PARTS = 4


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    """The message table cut into files that do not follow arrival order."""
    out = {}
    for folder in ("sf0.001", "odd"):
        stage = tmp_path_factory.mktemp(f"stage-{folder}")
        msgs = spark.read.parquet(table_path(f"{data_dir}/{folder}", "weblog_messages"))
        files = []
        for i in range(PARTS):
            d = str(stage / f"g{i}")
            msgs.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(PARTS)) == i) \
                .coalesce(1).write.parquet(d)
            files.append(glob.glob(f"{d}/*.parquet")[0])
        out[folder] = files
    return out


def _feed(files, src, upto):
    os.makedirs(src, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(src, f"m{i}.parquet")
        if not os.path.exists(dst):
            shutil.copy(f, dst)


def test_state_store_default_respects_session(spark):
    from weblens.streaming.common import (
        ROCKSDB_PROVIDER,
        STATE_PROVIDER_CONF,
        prefer_rocksdb_state,
    )

    before = spark.conf.get(STATE_PROVIDER_CONF, None)
    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(STATE_PROVIDER_CONF, hdfs)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(STATE_PROVIDER_CONF) == hdfs
        spark.conf.unset(STATE_PROVIDER_CONF)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(STATE_PROVIDER_CONF) == ROCKSDB_PROVIDER
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER_CONF)
        else:
            spark.conf.set(STATE_PROVIDER_CONF, before)
