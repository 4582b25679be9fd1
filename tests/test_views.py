"""Brightness and contrast of cameras' photos against plain Python."""

from collections import defaultdict

import plain
import pytest

from tidewatch.functions import png
from tidewatch.plans.views import camera_view_check


def by_hand(folder):
    """(camera, day) -> (photos, brightness, contrast, darkest), from one pixel after the other."""
    views, cameras = {}, defaultdict(set)
    for f in plain.read(folder, "image_files").itertuples():
        if f.length and png.probe(f.content)[0]:
            light = [0.299 * int(r) + 0.587 * int(g) + 0.114 * int(b) for r, g, b in png.decode(f.content)[1].reshape(-1, 3)]
            mean = sum(light) / len(light)
            views[f.path] = (f.modified.date(), mean, (sum((x - mean) ** 2 for x in light) / len(light)) ** 0.5)
    for e in plain.read(folder, "camera_events").itertuples():
        if e.camera_id and e.source_file in views:
            cameras[e.camera_id, views[e.source_file][0]].add(e.source_file)
    found = {}
    for key, paths in cameras.items():
        bright, contrast = zip(*(views[p][1:] for p in paths))
        found[key] = (len(paths), *(pytest.approx(x) for x in (sum(bright) / len(paths), sum(contrast) / len(paths), min(bright))))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_views_of_the_tables(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    found = camera_view_check(spark, folder).collect()
    want = by_hand(folder)
    assert want and {(r.camera_id, r.day): tuple(r)[2:] for r in found} == want
    assert len(found) == len(want)
