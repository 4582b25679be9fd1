"""The photo store of a field deployment: decoding, its catalog, and detection from a folder of files."""

import hashlib

import field
import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewatch.operators import images

DAY = 86_400


def test_colours_of_a_photo(spark):
    """A photo of one colour, written by Java's own encoder for this test."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(24, 16, 1)
    for x in range(24):
        for y in range(16):
            image.setRGB(x, y, (200 << 16) + (10 << 8) + 50)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", out)
    content = bytes(out.toByteArray())
    photos = spark.createDataFrame([("/a b.JPG", content), ("/copy", content), ("/cut", content[:-30])], "path string, content binary")
    found = {r.path: r for r in images.decode_photos(photos).collect()}
    assert not found["/cut"].valid and found["/a b.JPG"].pixels == found["/copy"].pixels
    assert (found["/copy"].height, found["/copy"].width) == (16, 24)
    assert np.abs(np.reshape(found["/copy"].pixels, (-1, 3)) - [200, 10, 50]).max() <= 4


def test_known_files_are_not_opened_again(spark, sf001, tmp_path):
    """The second time, contents that would fail to decode don't matter, because nobody reads them."""
    photos = spark.read.parquet(f"{sf001}/field_photos.parquet")
    first = {r.path: r for r in images.probe_files(photos, f"{tmp_path}/verdicts").collect()}
    unreadable = photos.withColumn("content", F.raise_error(F.lit("opened again")).cast("binary"))
    assert {r.path: r for r in images.probe_files(unreadable, f"{tmp_path}/verdicts").collect()} == first
