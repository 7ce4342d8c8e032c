"""Published report sets: shown whole or not at all."""

import os
from collections import Counter

import pytest

from aerolens.operators.lake import lake_rows
from aerolens.plans import queries, report_sets
from aerolens.plans.report_sets import changed_figures, current_set, publish_reports, read_set

from .brute import decode, is_alert, rows
from .golden import ROOT, lake_frames


def figures(spark, folder):
    return {tuple(r)[:5]: r["total_alerts"] for r in read_set(spark, folder).collect()}


def test_a_set_is_shown_once_complete(spark, tmp_dir, monkeypatch):
    lines, commits = lake_frames(spark)
    assert current_set(spark, tmp_dir) is None
    first = publish_reports(spark, lake_rows(lines, commits.where(f"path = '{ROOT}a.json'")), tmp_dir)
    assert current_set(spark, tmp_dir) == first
    before = figures(spark, first)

    # A run that fails after its reports are written, but before it shows them.
    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(report_sets, "replace_file", fail)
        with pytest.raises(OSError):
            publish_reports(spark, lake_rows(lines, commits), tmp_dir)
    assert current_set(spark, tmp_dir) == first and figures(spark, first) == before

    second = publish_reports(spark, lake_rows(lines, commits), tmp_dir)
    assert current_set(spark, tmp_dir) == second != first
    after = figures(spark, second)
    assert figures(spark, first) == before
    got = {tuple(r)[:5]: tuple(r)[5:] for r in changed_figures(read_set(spark, first), read_set(spark, second)).collect()}
    assert got == {k: (before.get(k, 0), n) for k, n in after.items() if n != before.get(k, 0)}
    assert got[("total_alerts", None, None, None, None)] == (3, 6)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_changes_of_a_week(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    log = {r["path"]: r["modification_time"] for r in spark.read.parquet(f"{tables}/lake_commits.parquet").collect()}
    cut = max(log.values()) - 604_800_000
    added = sum(is_alert(decode(r["line"])[5]) for r in spark.read.parquet(f"{tables}/lake_lines.parquet").collect() if log.get(r["path"], 0) > cut)
    grown = Counter()
    for r in rows(queries.publish_alert_reports(spark, tables)):
        assert r[6] > r[5]
        grown[r[0]] += r[6] - r[5]
    assert set(grown.values()) == ({added} if added else set()) and len(grown) == (4 if added else 0)
