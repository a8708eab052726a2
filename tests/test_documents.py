"""Text quality by shop and week against a plain version of the rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
import regex
from comparisons import data_dir

from vitrine.plans.documents import host_quality_trend

WORD = regex.compile(r"\P{White_Space}+")


def _fails(text: str | None) -> bool:
    words = WORD.findall(text or "")
    lines = [x for x in (regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", x) for x in (text or "").split("\n")) if x]
    n = len(words)
    return (not 50 <= n <= 100_000 or not 3 <= sum(map(len, words)) / n <= 10 or text.count("#") / n > 0.1
            or sum(x[0] in "•-*" for x in lines) > 0.9 * len(lines)
            or sum(x.endswith(("…", "...")) for x in lines) > 0.3 * len(lines)
            or sum(bool(regex.search(r"\p{L}", w)) for w in words) < 0.8 * n
            or len({w.lower() for w in words} & {"the", "be", "to", "of", "and", "that", "have", "with"}) < 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failures_by_source_and_week(spark, folder):
    root = data_dir(folder)
    groups = defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{root}/dated_documents.parquet").collect():
        day = r.arrived_at.date()
        group = groups[r.source, day - dt.timedelta(day.weekday())]
        group[0] += 1
        group[1] += _fails(r.text)
    found = {(r.source, r.week_date): r for r in host_quality_trend(spark, root).collect()}
    assert found.keys() == groups.keys() and any(failed for _, failed in groups.values())
    last = {}
    for (source, week), (documents, failed) in sorted(groups.items()):
        r, share = found[source, week], failed / documents
        assert (r.documents, r.failed, r.failed_share) == (documents, failed, pytest.approx(share))
        assert r.share_change == (pytest.approx(share - last[source]) if source in last else None)
        last[source] = share
