"""The effect of a new label file against plain Python."""

from collections import defaultdict

import plain
import pytest

from tidewatch.plans.rollout import label_file_rollout


def by_hand(folder, monkeypatch):
    """(label, route) before and after -> (messages, images)."""
    judged, read_labels = {}, plain.labels
    for name in ("labels-main.txt", "labels-alt.txt"):
        with monkeypatch.context() as patched:
            patched.setattr(plain, "labels", lambda f: read_labels(f, name))
            judged[name] = {path: (label, "reject" if reason else "alert" if label == "speedboat" else "track")
                            for path, (reason, label, _) in plain.verdicts(folder).items()}
    old, new = judged.values()
    messages, images = defaultdict(int), defaultdict(set)
    for path in plain.read(folder, "camera_events").source_file:
        if path in old and old[path] != new[path]:
            messages[old[path] + new[path]] += 1
            images[old[path] + new[path]].add(path)
    return {key: (n, len(images[key])) for key, n in messages.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_of_the_tables(spark, data_root, tables, monkeypatch):
    folder = f"{data_root}/{tables}"
    want = by_hand(folder, monkeypatch)
    found = label_file_rollout(spark, folder).collect()
    assert want and {tuple(r)[:4]: (r.messages, r.images) for r in found} == want
    assert len(found) == len(want)


def test_the_same_file_changes_nothing(spark, sf001):
    assert label_file_rollout(spark, sf001, proposed="labels-main.txt").isEmpty()
