"""Stream pairing driven by hand: when a record is released, and any order of arrival."""

from __future__ import annotations

import random

import pytest

from weftlog.streaming.pairing import PairingProcessor

MINUTE = 60_000_000
LABELS = ("matched", "left_only", "right_only")
FIELDS = ("_k", "_t", "_side", "_seq", "_payload", "_own")


class Group:
    """One group's state and timers, as the engine would hold them."""

    def __init__(self, timeout_us: int, bucket: int = 0) -> None:
        self.processor, self.key = PairingProcessor(MINUTE, timeout_us, LABELS), (0, bucket)
        self.list, self.value, self.timers, self.watermark, self.largest = [], None, set(), 0, 0
        self.processor.init(self)

    def getListState(self, name, schema):
        group = self

        class Rows:
            def get(self): return iter(group.list)
            def put(self, rows): group.list = list(rows)
            def clear(self): group.list = []

            def appendList(self, rows):
                group.list = group.list + list(rows)
                group.largest = max(group.largest, len(group.list))
        return Rows()

    def getValueState(self, name, schema):
        group = self

        class Value:
            def get(self): return group.value
            def update(self, value): group.value = value
            def clear(self): group.value = None
        return Value()

    def registerTimer(self, at): self.timers.add(at)
    def getCurrentWatermarkInMs(self): return self.watermark
    def getExpiryTimeInMs(self): return self.at

    def arrive(self, rows):
        assert not list(self.processor.handleInputRows(self.key, iter([dict(zip(FIELDS, r)) for r in rows]), self))

    def pass_time(self, watermark_ms):
        """The rows given out once the watermark is at ``watermark_ms``."""
        self.watermark, out = watermark_ms, []
        for self.at in sorted(t for t in self.timers if t <= watermark_ms):
            self.timers.discard(self.at)
            out += [(r.left_seq, r.right_seq, r.status) for r in self.processor.handleExpiredTimer(self.key, self, self)]
        return out


def test_a_lone_record_leaves_at_its_time_plus_the_timeout():
    group = Group(3_000_000)
    group.arrive([("p", 10_000_000, 0, 1, "", True), ("p", 50_000_000, 1, 2, "", True)])
    assert group.pass_time(13_000) == []
    assert group.pass_time(13_001) == [(1, None, "left_only")]
    group.arrive([("p", 47_000_000, 0, 3, "", True)])  # a partner exactly at the limit
    assert group.pass_time(50_001) == []
    assert group.pass_time(53_001) == [(3, 2, "matched")]
    group.pass_time(70_000)
    assert (group.list, group.value) == ([], None)


@pytest.mark.parametrize("seed", range(20))
def test_any_order_of_arrival_gives_the_same_rows(seed):
    rng, timeout = random.Random(seed), (1, 3, 10)[seed % 3] * 1_000_000
    records = sorted({(rng.choice("pq"), rng.randrange(60) * 1_000_000, rng.randrange(2)): None for _ in range(60)})
    rows = [(k, t, side, n, "", True) for n, (k, t, side) in enumerate(records)]
    expected = set()
    for a, b in zip(rows, [*rows[1:], None]):
        near = b is not None and a[0] == b[0] and a[2] != b[2] and b[1] - a[1] <= timeout
        if near:
            expected.add((*((a[3], b[3]) if a[2] == 0 else (b[3], a[3])), "matched"))
    paired = {(side, seq) for *seqs, _ in expected for side, seq in enumerate(seqs)}
    expected |= {(r[3], None, LABELS[1]) if r[2] == 0 else (None, r[3], LABELS[2]) for r in rows if (r[2], r[3]) not in paired}

    group, found, waiting = Group(timeout), [], rows[:]
    for watermark in range(0, 130_000, 7_000):
        due = [r for r in waiting if r[1] < (watermark + 7_000) * 1000 or rng.random() < 0.2]  # before it is too late
        waiting = [r for r in waiting if r not in due]
        rng.shuffle(due)
        if due:
            group.arrive(due)
        found += group.pass_time(watermark)
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert not group.list


def test_many_rows_share_a_state_entry():
    group = Group(3_000_000)
    group.arrive([("p", n * 10_000, 0, n, "", True) for n in range(1_500)])
    assert len(group.list) == 2
    assert group.pass_time(70_000) == [(n, None, "left_only") for n in range(1_500)]
    assert not group.list
