"""Temperatures against a search over all of them, and the corrected confidence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from comparisons import data_dir

from vitrine.operators.calibration import fit_temperatures
from vitrine.plans.calibration import score_calibration_run
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse


def _loss(logs: np.ndarray, labels: np.ndarray, temperature: float) -> float:
    scaled = logs / temperature
    return float(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]))


def _best(logs: np.ndarray, labels: np.ndarray) -> float:
    """Golden-section search on a logarithmic scale."""
    low, high, ratio = math.log(0.05), math.log(20), (5 ** 0.5 - 1) / 2
    for _ in range(60):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        if _loss(logs, labels, math.exp(a)) < _loss(logs, labels, math.exp(b)):
            high = b
        else:
            low = a
    return math.exp((low + high) / 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_temperatures_of_the_tables(spark, folder):
    root = data_dir(folder)
    names = [r.class_name for r in spark.read.parquet(f"{root}/class_names.parquet").orderBy("class_id").collect()]
    rows = spark.read.parquet(f"{root}/model_scores.parquet").collect()
    warehouse = Warehouse(spark, run_folder(spark, "calibration"))
    found = {r.score_id: r for r in score_calibration_run(spark, root, warehouse).collect()}
    assert len(found) == len(rows)
    for version in {r.model_version for r in rows}:
        good = [r for r in rows if r.model_version == version
                and not any(p is None or math.isnan(p) for p in r.probs)]
        known = [r for r in good if r.true_label in names]
        logs = np.log(np.maximum([r.probs for r in known], 1e-12))
        temperature = _best(logs, np.array([names.index(r.true_label) for r in known]))
        for r in good:
            powers = np.maximum(r.probs, 1e-12) ** (1 / temperature)
            assert found[r.score_id].temperature == pytest.approx(temperature, rel=1e-3)
            assert found[r.score_id].calibrated_confidence == pytest.approx(powers.max() / powers.sum(), rel=5e-3)
    stored = warehouse.read("temperatures").collect()
    assert stored and all(r.loss_after <= r.loss_before + 1e-12 for r in stored)


def test_extreme_versions(spark):
    """Versions that are always right, always wrong or undecided end at the bounds or at any value."""
    right, wrong, flat = [math.log(p) for p in (0.6, 0.3, 0.1)], [math.log(p) for p in (0.2, 0.7, 0.1)], [math.log(1 / 3)] * 3
    rows = [("right", 0, right), ("right", 0, right), ("wrong", 0, wrong), ("flat", 1, flat), (None, 0, right),
            (None, 1, right), (None, 0, right)]
    found = fit_temperatures(spark.createDataFrame(rows, "model_version string, label_position int, logs array<double>"))
    assert found["right"] == pytest.approx(0.05) and found["wrong"] == pytest.approx(20)
    assert 0.05 <= found["flat"] <= 20
    logs, labels = np.array([right] * 3), np.array([0, 1, 0])
    assert found[None] == pytest.approx(_best(logs, labels), rel=1e-3)
