"""Golden cases for the PNG reader, resize and normalisation."""

import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.functions import png
from tidewatch.operators import images


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_row(row: np.ndarray, prev: np.ndarray, kind: int, bpp: int) -> bytes:
    raw = row.astype(np.int32)
    up = prev.astype(np.int32)
    out = np.zeros_like(raw)
    for i in range(len(raw)):
        a = raw[i - bpp] if i >= bpp else 0
        b = up[i]
        c = up[i - bpp] if i >= bpp else 0
        if kind == 0:
            pred = 0
        elif kind == 1:
            pred = a
        elif kind == 2:
            pred = b
        elif kind == 3:
            pred = (a + b) // 2
        else:
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
        out[i] = (raw[i] - pred) & 0xFF
    return bytes([kind]) + out.astype(np.uint8).tobytes()


def encode_png(samples: np.ndarray, colour_type: int, filters=(0, 1, 2, 3, 4)) -> bytes:
    """A minimal 8-bit PNG writer for building test files."""
    h, w, c = samples.shape
    rows, prev = [], np.zeros(w * c, dtype=np.uint8)
    for y in range(h):
        row = samples[y].reshape(-1).astype(np.uint8)
        rows.append(_filter_row(row, prev, filters[y % len(filters)], c))
        prev = row
    header = struct.pack(">IIBBBBB", w, h, 8, colour_type, 0, 0, 0)
    return (png.SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(b"".join(rows)))
            + _chunk(b"IEND", b""))


@pytest.mark.parametrize("colour_type,channels", [(2, 3), (6, 4), (0, 1), (4, 2)])
def test_decode_all_filters_and_modes(colour_type, channels):
    rng = np.random.default_rng(colour_type)
    samples = rng.integers(0, 256, size=(7, 5, channels), dtype=np.uint8)
    mode, rgb = png.decode(encode_png(samples, colour_type))
    assert mode == png.COLOUR_TYPES[colour_type][1]
    expected = samples[:, :, :3] if channels >= 3 else np.repeat(samples[:, :, :1], 3, axis=2)
    assert rgb.shape == (7, 5, 3)
    assert np.array_equal(rgb, expected)


def test_truncated_empty_and_junk_are_not_images():
    # Deliberately broken files, made up for the test.
    data = encode_png(np.zeros((4, 4, 3), dtype=np.uint8), 2)
    assert png.probe(data)[0]
    assert not png.probe(data[: len(data) // 2])[0]
    assert not png.probe(b"")[0]
    assert not png.probe(b"definitely not an image")[0]


def test_resize_golden_case():
    img = np.array([[0, 10], [20, 30]], dtype=np.uint8).reshape(2, 2, 1)
    out = images.resize_bilinear(img, 4, 4)[:, :, 0]
    expected = [[0, 5, 10, 10], [10, 15, 20, 20], [20, 25, 30, 30], [20, 25, 30, 30]]
    assert out.tolist() == expected


def test_same_size_resize_is_identity():
    img = np.random.default_rng(1).integers(0, 256, size=(9, 6, 3), dtype=np.uint8)
    assert np.array_equal(images.resize_bilinear(img, 9, 6), img.astype(np.float32))


def test_resized_values_are_exact_and_equal_ones_are_equal_floats():
    rgb = np.random.default_rng(3).integers(0, 256, size=(48, 80, 3), dtype=np.uint8)
    found = images.resize_bilinear(rgb)
    pixels, size = rgb.astype(object), images.TARGET_SIZE
    for y, x in [(0, 0), (5, 7), (101, 33), (223, 223), (220, 3)]:
        (top, down), (left, right) = divmod(y * 48, size), divmod(x * 80, size)
        lower, beside = min(top + 1, 47), min(left + 1, 79)
        parts = ((pixels[top, left] * (size - right) + pixels[top, beside] * right) * (size - down)
                 + (pixels[lower, left] * (size - right) + pixels[lower, beside] * right) * down)
        assert [float(v) for v in found[y, x]] == [float(np.float32(p / size**2)) for p in parts]
    # Weights here are multiples of 1/14, so all values are multiples of 1/196.
    assert len(np.unique(found)) == len(np.unique(np.rint(found.astype(float) * 196)))


@pytest.mark.parametrize("size", [1, 3, 16, 300])
def test_resize_to_other_sizes_stays_within_the_neighbours(size):
    white = np.full((5, 9, 3), 255, dtype=np.uint8)
    assert (images.resize_bilinear(white, size, size) == 255).all()


def test_prepared_pictures_of_one_size_stand_together(spark):
    shapes = [(4, 6, 3), (6, 4, 3), (5, 5, 3)]
    files = [(str(i), bytearray(encode_png(np.full(shapes[i % 3], i, np.uint8), 2))) for i in range(12)] + [("broken", bytearray(b"?")), ("empty", None)]
    stored = spark.createDataFrame(files, "path string, content binary").coalesce(1)
    for prepared, shift in ((images.resize_images(stored, 8), 0), (images.prepared_tensors(stored, 8), 117)):
        rows = prepared.collect()
        assert {r.path: set(r.pixels) for r in rows} == {str(i): {float(i - shift)} for i in range(12)}
        kinds = [int(r.path) % 3 for r in rows]
        assert sum(a != b for a, b in zip(kinds, kinds[1:])) == 2


def test_normalize_golden_case():
    out = images.normalize(np.array([0, 117, 255], dtype=np.float32))
    assert out.tolist() == [-117.0, 0.0, 138.0]
    assert out.dtype == np.float32


def test_probing_holds_one_file_beside_the_batch():
    files = pa.array([bytes([i]) * 1_000_000 for i in range(30)])  # no image, made up for the test
    tracemalloc.start()
    found = images._probe(files).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [{"valid": False, "width": None, "height": None, "mode": None}] * 30
    assert peak < 5_000_000


def test_probe_cache_gives_the_same_answers(spark, odd):
    import tempfile

    from tidewatch.sources.tables import Tables

    files = Tables(spark, odd).image_files
    cache = tempfile.mkdtemp(prefix="probe-cache-") + "/probes"
    cold = images.probe_files(files, cache).toPandas().sort_values("path").reset_index(drop=True)
    warm = images.probe_files(files, cache).toPandas().sort_values("path").reset_index(drop=True)
    assert cold.equals(warm)
    direct = files.select("path", "content").toPandas()
    by_path = dict(zip(direct.path, direct.content))
    for row in cold.itertuples():
        ok, width, height, mode = png.probe(by_path[row.path])
        assert bool(row.valid) == ok
        if ok:
            assert (row.width, row.height, row.mode) == (width, height, mode)
