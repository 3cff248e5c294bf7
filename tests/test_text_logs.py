"""Join of two text logs: settings, padding and both rules for malformed lines.  The lines are made up."""

from __future__ import annotations

import pytest

from weftlog.plans.text_logs import Layout, join_text_logs

LEFT = ["a;2026-03-02 23:59:59;x", "a;2026-03-02 00:00:00;x", " b ;2026-03-03 00:00:00;\ty", ";2026-03-02 00:00:00;z", "a;2026-03-03 01:00:00;x"]
RIGHT = ["2026-03-02 12:00:00;a", "2026-03-02 12:00:00;a", "2026-03-02 12:00:00;b", "2026-03-02 12:00:00; "]


def run(spark, folder, left, right, **settings):
    for name, lines in (("left", left), ("right", right)):
        (folder / name).mkdir()
        (folder / name / "a.txt").write_text("".join(f"{line}\n" for line in lines))
    found = join_text_logs(spark, *(str(folder / x) for x in ("left", "right", "out")), Layout(3, 0, 1), Layout(2, 1, 0),
                           separator=";", time_format="yyyy-MM-dd HH:mm:ss", **settings)
    return sorted(map(tuple, found.collect()))


def test_rows(spark, tmp_path):
    match = "|2026-03-02 12:00:00|a"
    assert run(spark, tmp_path, LEFT, RIGHT[:3]) == [
        ("left_only", "a|2026-03-03 01:00:00|x|-1|-1"), ("left_only", "b|2026-03-03 00:00:00|y|-1|-1"),
        ("left_only", "|2026-03-02 00:00:00|z|-1|-1"),
        *[("matched", f"a|2026-03-02 00:00:00|x{match}")] * 2, *[("matched", f"a|2026-03-02 23:59:59|x{match}")] * 2]


def test_malformed_lines_end_the_job_or_are_set_aside(spark, tmp_path):
    bad = [*LEFT[:1], "a;b", "a;2026-02-30 00:00:00;x"]
    (tmp_path / "fail").mkdir()
    with pytest.raises(Exception, match="malformed line"):
        run(spark, tmp_path / "fail", bad, RIGHT[:1])
    (tmp_path / "drop").mkdir()
    assert len(run(spark, tmp_path / "drop", bad, RIGHT[:1], on_malformed="drop")) == 1
    rejected = spark.read.parquet(str(tmp_path / "drop" / "out" / "rejected" / "left"))
    assert sorted(map(tuple, rejected.collect())) == [("a;2026-02-30 00:00:00;x", "bad_time"), ("a;b", "field_count")]
