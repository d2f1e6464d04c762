"""Tables that are stored between the steps of a job."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

from dataloom.session import materialize


def test_shuffle_files_go_once_a_table_is_stored(spark):
    local = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))
    shuffled = lambda: {str(p) for top in Path(local).glob("blockmgr-*") for p in top.glob("*/shuffle_*.data")}
    before = shuffled()
    assert materialize(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    kept = lambda: [p for p in shuffled() - before if os.path.getsize(p) > 1000]
    for _ in range(20):
        if not kept():
            break
        time.sleep(0.2)
    assert not kept()
