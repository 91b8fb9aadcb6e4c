"""The command line: a daily run, its repeat, and compaction of the state it wrote."""

from __future__ import annotations

import tempfile

from ledgerloom.__main__ import main
from ledgerloom.plans import daily


def test_run_day_then_compact(spark, small_dir, capsys):
    work = tempfile.mkdtemp(prefix="cli-")
    args = ["--root", small_dir, "--lake", f"{work}/lake", "--state", f"{work}/state", "--date", "2030-01-30"]
    main(["run-day", *args])
    main(["run-day", *args])
    before = daily.activity_store(spark, small_dir, f"{work}/state/activity").read().collect()
    main(["compact", "--root", small_dir, "--state", f"{work}/state"])
    out = capsys.readouterr().out
    assert "activity" in out and "demographic" in out
    store = daily.activity_store(spark, small_dir, f"{work}/state/activity")
    assert store.pending_change_sets() == 0
    assert sorted(map(repr, store.read().collect())) == sorted(map(repr, before))
