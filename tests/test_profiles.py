"""Player profiles from text folders: new files between calls, bad files, and any cut into files."""

from __future__ import annotations

import os

import pytest

from weftlog.streaming.profiles import checked_lines, player_profiles, rejected_lines, update_player_profiles


def settlement(player: str, world: str, room: str, time: str) -> str:
    """A made-up settlement line."""
    return f"t=1&__addcol1__worldid={world}|" + ",".join(["x", room, player, time, *["0"] * 52])


def stats(player: str, score: str) -> str:
    return f"1|0|0|0|0|0|0|{score}|{player}"


MATCHES = [settlement("7", "b", "r1", "2026-03-02 10:00:00"), settlement("7", "a", "r1", "2026-03-02 10:00:00"),
           settlement("7", "a", "r1", "2026-03-02 10:00:00"), settlement("007", "a", "r1", "2026-03-01 00:00:00"),
           "no body", settlement("7", "c", "r9", "2026-03-01 09:00:00") + "\r"]
SCORES = [stats("7", "100"), stats("7", "300"), stats("7", "9999999999"), stats("9", "-1"), "1|2", stats("7", "300")]


def land(folder, name: str, lines: list[str]) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())


def rows(df) -> list[tuple]:
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_calls_with_new_files_between_equal_one_call(spark, tmp_path):
    folders = lambda name: [str(tmp_path / f"{name}-{x}") for x in ("matches", "scores", "checkpoint", "table")]
    for k, match in enumerate(MATCHES):
        land(tmp_path / "cut-matches", f"{k}.txt", [match])
        land(tmp_path / "cut-scores", f"{k}.txt", [SCORES[k]])
        if k in (1, 5):
            cut = update_player_profiles(spark, *folders("cut"), files_per_batch=3)
    land(tmp_path / "whole-matches", "all.txt", MATCHES)
    land(tmp_path / "whole-scores", "all.txt", SCORES)
    whole = update_player_profiles(spark, *folders("whole"))
    assert rows(cut) == rows(whole) == [
        ("007", "1", "2026-03-01 00:00:00", "2026-03-01 00:00:00", "a", "None"),
        ("7", "3", "2026-03-01 09:00:00", "2026-03-02 10:00:00", "a", "300"),
        ("9", "0", "None", "None", "None", "None"),
    ]
    bad = [("settlements", "no body", "no_body"), ("stats", "1|2", "field_count")]
    assert rows(rejected_lines(spark, folders("cut")[3])) == rows(rejected_lines(spark, folders("whole")[3])) == bad
    again = update_player_profiles(spark, *folders("whole")[:2], str(tmp_path / "lost"), folders("whole")[3])
    assert rows(again) == rows(whole)


def test_only_rejected_lines_keep_their_text(spark):
    frame = lambda lines: spark.createDataFrame([(line,) for line in lines], "value string")
    found = checked_lines(frame([MATCHES[1], "no body", ""]), frame([SCORES[1], SCORES[2], "1|2", ""]))
    assert "value" not in found.columns
    columns = ("log", "status", "rejected", "player_key", "world_id", "room_id", "last_settle", "worst_abuse")
    none = ("None",) * 5
    assert rows(found.select(*columns)) == sorted([
        ("settlements", "valid", "None", "7", "a", "r1", "2026-03-02 10:00:00", "None"),
        ("settlements", "no_body", "no body", *none), ("settlements", "no_body", "", *none),
        ("stats", "valid", "None", "7", "None", "None", "None", "300"),
        ("stats", "valid", "None", "7", "None", "None", "None", "None"),
        ("stats", "field_count", "1|2", *none), ("stats", "field_count", "", *none),
    ])


def test_an_unreadable_file_keeps_the_last_good_table(spark, tmp_path):
    folders = [str(tmp_path / x) for x in ("matches", "scores", "checkpoint", "table")]
    land(tmp_path / "matches", "a.txt", MATCHES[:1])
    land(tmp_path / "scores", "a.txt", SCORES[:1])
    good = rows(update_player_profiles(spark, *folders))
    (tmp_path / "scores" / "b.txt.gz").write_bytes(b"not gzip at all")
    with pytest.raises(Exception):
        update_player_profiles(spark, *folders)
    assert rows(player_profiles(spark, folders[3])) == good
    os.replace(tmp_path / "scores" / "b.txt.gz", tmp_path / "b.bad")
    land(tmp_path / "scores", "c.txt", [stats("7", "200")])
    assert rows(update_player_profiles(spark, *folders))[0][5] == "200"
