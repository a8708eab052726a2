"""Uploaded photographs, lasting tables and saved models."""

from __future__ import annotations

import pyarrow as pa
import numpy as np
from vitrine.plans import runs
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse

UPLOADS = "upload_id long, height int, width int, channels int, pixels array<int>"


def test_logs_grow_and_runs_stay_apart(spark, sf0001):
    log = Warehouse(spark, run_folder(spark, "scanner"))
    assert [runs.scan_batch_append(spark, sf0001, n=4, seed=s, scan_log=log).count() for s in (1, 2)] == [4, 4]
    assert log.read("scan_log").count() == 8
