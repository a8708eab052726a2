"""Totals that grow run by run equal those of a single run."""

from __future__ import annotations

import pytest
from comparisons import assert_same_rows, data_dir

from vitrine.plans import scans, scoring, totals
from vitrine.session import run_folder
from vitrine.sinks.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_and_figures_of_one_run(spark, folder):
    root, store = data_dir(folder), Warehouse(spark, run_folder(spark, "totals"))
    assert_same_rows(totals.dashboard_incremental_refresh(spark, root, store), root, totals.DASHBOARD_TOTALS_SQL)
    for name, sql in (("prediction_kpis", scoring.PREDICTION_KPIS_SQL), ("confusion_counts", scoring.CONFUSION_COUNTS_SQL),
                      ("trend_log", scans.TREND_LOG_SQL)):
        assert_same_rows(store.read(f"figures/{name}"), root, sql)


def test_totals_of_many_runs(spark, odd, monkeypatch):
    """Rows arrive in overlapping parts, one run fails before its end and is repeated, and all come again."""
    rows = totals.countable_rows(*[spark.read.parquet(f"{odd}/{name}.parquet")
                                   for name in ("model_scores", "scan_log", "class_names")]).cache()
    store = Warehouse(spark, run_folder(spark, "totals"))
    totals.add_to_totals(store, rows.where("id % 3 = 0"))
    append = Warehouse.append

    def failing(self, name, *args):
        if name == "finished_runs":
            raise OSError("storage is away")
        return append(self, name, *args)

    monkeypatch.setattr(Warehouse, "append", failing)
    with pytest.raises(OSError):
        totals.add_to_totals(store, rows.where("id % 3 < 2"))
    monkeypatch.undo()
    for part in ("id % 3 < 2", "id % 3 > 0", "true", "false"):
        totals.add_to_totals(store, rows.where(part))
    assert_same_rows(totals.stored_totals(store), odd, totals.DASHBOARD_TOTALS_SQL)
    rows.unpersist()
