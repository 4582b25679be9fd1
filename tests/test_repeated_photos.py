"""Results that carry a photo's bytes with each message that names it."""

from datetime import datetime

import numpy as np
import pytest

from test_images import encode_png
from tidewatch import schemas
from tidewatch.plans import detection

N_PHOTOS, MESSAGES_EACH = 40, 25


@pytest.fixture(scope="module")
def photos():
    """Made-up pictures of noise, about 70 kB each, that hardly compress."""
    draw = np.random.default_rng(1)
    return {f"cam/{i}.png": encode_png(draw.integers(0, 256, (150, 150, 3)), 2) for i in range(N_PHOTOS)}


@pytest.fixture(scope="module")
def tables(spark, photos, tmp_path_factory):
    """A table folder in which each photo is named by messages far apart, and one message names none."""
    folder, now = str(tmp_path_factory.mktemp("tables")), datetime(2024, 5, 1)
    paths = [*photos] * MESSAGES_EACH + ["cam/none.png"]
    rows = {
        "camera_events": ([(i, 0, None, "c", "pier", "1", "2", "t", path, now) for i, path in enumerate(paths)],
                          schemas.TOPIC_MESSAGE),
        "image_files": ([(path, now, len(b), bytearray(b)) for path, b in photos.items()], schemas.IMAGE_FILE),
        "model_outputs": ([(path, [0.25, 0.75]) for path in photos], schemas.MODEL_OUTPUT),
        "label_files": ([("labels-main.txt", "buoy\nspeedboat\n")], schemas.LABEL_FILE),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [detection.attach_image_bytes, detection.classify_events])
def test_written_result_holds_a_photo_about_once(spark, photos, tables, tmp_path, job):
    job(spark, tables).write.parquet(f"{tmp_path}/out")
    rows = spark.read.parquet(f"{tmp_path}/out").select("msg_offset", "source_file", "image").collect()
    assert sorted(r.msg_offset for r in rows) == list(range(N_PHOTOS * MESSAGES_EACH))
    assert all(bytes(r.image) == photos[r.source_file] for r in rows)
    written = sum(f.stat().st_size for f in (tmp_path / "out").rglob("*.parquet"))
    assert written < 2 * sum(map(len, photos.values()))
