"""Mixing against a plain walk through each source's documents."""

import math
from collections import defaultdict

import pytest

from tidewatch.llm import mixing


def schedules(spark, named):
    rows = [(source, [(float(at), float(w)) for at, w in points]) for source, points in named.items()]
    return spark.createDataFrame(rows, f"source string, schedule {mixing.SCHEDULE}")


def filled_up(sizes, weights, repeats):
    """Targets found by handing out words in many small steps."""
    targets, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        open_now = [s for s in sizes if weights[s] and targets[s] < repeats * sizes[s] - 1e-9]
        step = min(left, min((repeats * sizes[s] - targets[s]) / weights[s] for s in open_now) * sum(weights[s] for s in open_now))
        share = step / sum(weights[s] for s in open_now)
        for s in open_now:
            targets[s] += share * weights[s]
        left -= step
    return targets


SIZES = {"a": [5, 0, 7, 3], "b": [400, 300], None: [50] * 30, "tiny": [1], "ü": [9000]}
POINTS = {"a": [(0, 1), (1, 9)], "b": [(0, 3), (0.5, 0), (1, 0)], None: [(0, 0), (0.25, 0), (1, 4)], "tiny": [(0, 50), (1, 50)],
          "ü": [(0, 1), (1, 1)]}


@pytest.fixture(scope="module", params=[100_000, 4])
def mix(spark, request):
    """One mix, also with very small blocks, so that sources span many."""
    rows = [(i, source, size, "x") for i, (source, size) in enumerate((s, n) for s, sizes in SIZES.items() for n in sizes)]
    docs = spark.createDataFrame([*rows, rows[0], (900, "b", None, "x")], "doc_id long, source string, size long, block string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "BLOCK_ROWS", request.param)
        return mixing.mixed(docs.repartition(3), schedules(spark, POINTS)).collect()


def area(points, until=1.0):
    total = 0.0
    for (a, x), (b, y) in zip(points, points[1:]):
        end = min(b, until)
        if end > a:
            total += (end - a) * (x + x + (y - x) * (end - a) / (b - a)) / 2
    return total


def test_targets_and_repeats(mix):
    sizes = {s: sum(n) for s, n in SIZES.items()} | {"a": 20}  # one row of "a" repeats
    want = filled_up(sizes, {s: area(p) for s, p in POINTS.items()}, 3)
    taken = defaultdict(int)
    for row in mix:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(want[row.source])
        assert row.taken == sum(u.words for u in row.uses) and len(row.uses) <= 3 and all(u.words <= row.size for u in row.uses)
        taken[row.source] += row.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert len(mix) == sum(map(len, SIZES.values())) + 2


def test_moments_follow_the_schedule(mix):
    for source, points in POINTS.items():
        uses = sorted((u.at, u.words) for row in mix if row.source == source for u in row.uses)
        total, before = sum(words for _, words in uses), 0
        for at, words in uses:
            assert area(points, at) / area(points) == pytest.approx((before + words / 2) / total, abs=1e-9)
            before += words


def test_sorted_by_first_use(mix):
    firsts = [row.uses[0].at if row.uses else math.inf for row in mix]
    assert firsts == sorted(firsts)


def test_training_sequence(spark, mix):
    again = spark.createDataFrame(mix, f"doc_id long, source string, size long, source_size long, target double, taken long, "
                                       "uses array<struct<at:double,words:long>>")
    steps = [(r.at, r.doc_id, r.words) for r in mixing.training_sequence(again).collect()]
    assert steps == sorted(steps) and len(steps) == sum(len(row.uses) for row in mix)


def test_weights_in_turn_by_code_point(spark):
    names = spark.createDataFrame([(n,) for n in ("b", None, "a", "B", "é", "b")], "source string")
    found = {r.source: area([(p["at"], p["weight"]) for p in r.schedule]) for r in mixing.alternating_schedules(names).collect()}
    assert found == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_nothing_to_mix(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mixed(none, mixing.alternating_schedules(none)).count() == 0
    empty = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, source string, size long")
    assert [r.taken for r in mixing.mixed(empty, mixing.alternating_schedules(empty)).collect()] == [0, 0]
