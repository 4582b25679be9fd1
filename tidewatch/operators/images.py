"""Image-store operators: probing, decoding, resizing and normalising.

Per-file work runs once per stored file in Arrow batches on executors. Event
rows never carry pixels: they join to small per-file verdicts instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import png
from tidewatch.sources import jpeg

TARGET_SIZE = 224
PIXEL_MEAN = 117.0
PIXEL_SCALE = 1.0

# Rows per Arrow batch emitted by stages that produce full-size tensors:
# one 224 x 224 x 3 float image is about 600 kB.
TENSOR_BATCH_ROWS = 32

PROBE_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType(), False),
    T.StructField("width", T.IntegerType(), True),
    T.StructField("height", T.IntegerType(), True),
    T.StructField("mode", T.StringType(), True),
])


def _probe(content: pa.Array) -> pa.Array:
    """Judge files one by one: beside the batch, a task holds a single file's bytes and pixels."""
    rows = [dict(zip(PROBE_TYPE.names, png.probe(b.as_py()))) for b in content]
    return pa.array(rows, pa.struct([("valid", pa.bool_()), ("width", pa.int32()), ("height", pa.int32()), ("mode", pa.string())]))


_probe_udf = F.arrow_udf(_probe, PROBE_TYPE)


def probe_image(content: Column) -> Column:
    """struct(valid, width, height, mode) of an image's bytes."""
    return _probe_udf(content)


#: Folder of the verdicts on stored files. Change the number when the readers accept other files than before.
PROBE_CACHE = "image-verdicts-2"

PROBE_COLUMNS = ["path", "modified", "length", "valid", "width", "height", "mode"]


def probe_files(image_files: DataFrame, cache_dir: str | None = None) -> DataFrame:
    """(path, length, valid, width, height, mode): one row per stored file.

    Verdicts are kept in a table keyed by path, modification time and length (``cache_dir``, by default
    a folder under the session's work folder). Files that it holds aren't opened again: a later job reads the
    listing alone, without contents. New files are judged where they are read, so no contents move between executors
    unless many files are new at once.
    """
    from tidewatch.operators.sinks import table_exists
    from tidewatch.session import work_root

    spark, key = image_files.sparkSession, PROBE_COLUMNS[:3]
    cache_dir = cache_dir or f"{work_root(spark)}/{PROBE_CACHE}"
    listing, unseen = image_files.select(*key), image_files
    if table_exists(spark, f"{cache_dir}/_SUCCESS"):
        new = listing.join(spark.read.parquet(cache_dir).select(*key), on=key, how="left_anti")
        unseen = None if new.isEmpty() else image_files.join(new, on=key, how="left_semi")
    if unseen is not None:
        _judged(unseen).write.mode("append").parquet(cache_dir)
    # Two jobs may judge one file at the same time, and both keep the same verdict.
    verdicts = spark.read.parquet(cache_dir).dropDuplicates(key)
    return listing.join(verdicts, on=key, how="inner").drop("modified")


def _judged(image_files: DataFrame) -> DataFrame:
    """PROBE_COLUMNS of every file, from its contents."""
    from tidewatch.session import fresh_dir

    spark, staging = image_files.sparkSession, fresh_dir(image_files.sparkSession, "image-verdicts-new")
    image_files.select("path", "modified", "length", jpeg.is_jpeg(F.col("content")).alias("jpeg"),
                       probe_image(F.col("content")).alias("p")).select(
        "path", "modified", "length", "p.valid", "p.width", "p.height", "p.mode", "jpeg").write.parquet(staging)
    rows = spark.read.parquet(staging)
    if rows.where("jpeg").isEmpty():
        return rows.drop("jpeg")
    photos = jpeg.pictures(image_files).select(
        "path", F.lit(True).alias("valid"), "width", "height",
        F.when(F.col("nChannels") == 1, F.lit("grey")).otherwise(F.lit("rgb")).alias("mode"))
    judged = rows.where("jpeg").select("path", "modified", "length").join(photos, "path", "left").withColumn(
        "valid", F.coalesce("valid", F.lit(False)))
    return rows.where("NOT jpeg").drop("jpeg").unionByName(judged)


def image_rejects(image_files: DataFrame) -> DataFrame:
    """Stored files that cannot feed the classifier, with the reason."""
    probed = probe_files(image_files)
    reason = (F.when(F.col("length") == 0, F.lit("empty_file"))
              .when(~F.col("valid"), F.lit("unreadable_image")))
    return (probed.select("path", "length", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def image_size_profile(image_files: DataFrame) -> DataFrame:
    """Decodable images counted by stored width, height and colour mode."""
    probed = probe_files(image_files).where(F.col("valid") & (F.col("length") > 0))
    mode = F.when(F.col("mode") == F.lit("palette"), F.lit("rgb")).otherwise(F.col("mode"))
    return (probed.groupBy("width", "height", mode.alias("mode"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")))


# ---------------------------------------------------------------------------
# Full decoding and tensor preparation (mapInArrow: one pass per file batch)

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("valid", T.BooleanType(), False),
    T.StructField("height", T.IntegerType(), True),
    T.StructField("width", T.IntegerType(), True),
    T.StructField("channels", T.IntegerType(), True),
    T.StructField("pixels", T.ArrayType(T.IntegerType()), True),
])

TENSOR_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("pixels", T.ArrayType(T.FloatType()), False),
])


def _decode_batches(batches):
    """Decode files a few at a time, so that a task holds few images' pixels."""
    for batch in (b.slice(at, TENSOR_BATCH_ROWS) for b in batches for at in range(0, b.num_rows, TENSOR_BATCH_ROWS)):
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {"path": [], "valid": [], "height": [], "width": [], "channels": [], "pixels": []}
        for path, content in zip(paths, contents):
            rgb = _decode_or_none(content)
            out["path"].append(path)
            out["valid"].append(rgb is not None)
            out["height"].append(None if rgb is None else int(rgb.shape[0]))
            out["width"].append(None if rgb is None else int(rgb.shape[1]))
            out["channels"].append(None if rgb is None else 3)
            out["pixels"].append(None if rgb is None else rgb.reshape(-1).astype(np.int32))
        yield _to_batch(out, DECODED_SCHEMA)


def _decode_or_none(content):
    if not content:
        return None
    try:
        return png.decode(bytes(content))[1]
    except (png.PngError, ValueError):
        return None


def _to_batch(columns: dict, schema: T.StructType) -> pa.RecordBatch:
    arrays = []
    for field in schema.fields:
        values = columns[field.name]
        if isinstance(field.dataType, T.ArrayType):
            elem = pa.int32() if isinstance(field.dataType.elementType, T.IntegerType) else pa.float32()
            arrays.append(pa.array([None if v is None else v for v in values], type=pa.list_(elem)))
        elif isinstance(field.dataType, T.IntegerType):
            arrays.append(pa.array(values, type=pa.int32()))
        elif isinstance(field.dataType, T.BooleanType):
            arrays.append(pa.array(values, type=pa.bool_()))
        else:
            arrays.append(pa.array(values, type=pa.string()))
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])


def decode_images(image_files: DataFrame) -> DataFrame:
    """Every stored file decoded to height, width and flat RGB pixels (0-255)."""
    return image_files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def _view_batches(batches):
    """Brightness and contrast of each readable file; its pixels stay in the task."""
    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rgb = _decode_or_none(content.as_py())
            if rgb is not None:
                light = rgb.reshape(-1, 3) @ np.array([0.299, 0.587, 0.114])
                rows.append({"path": path, "brightness": float(light.mean()), "contrast": float(light.std())})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("path", pa.string()), ("brightness", pa.float64()), ("contrast", pa.float64())]))


def photo_views(image_files: DataFrame) -> DataFrame:
    """(path, brightness, contrast) of every file that decodes.

    Brightness is the mean over the pixels, weighted as the eye sees colours, and contrast their standard deviation.
    """
    return image_files.select("path", "content").mapInArrow(_view_batches, "path string, brightness double, contrast double")


def _picture_batches(batches):
    """Pixels of pictures as Spark's image source gives them: bytes in B, G, R order, or grey alone."""
    for batch in (b.slice(at, TENSOR_BATCH_ROWS) for b in batches for at in range(0, b.num_rows, TENSOR_BATCH_ROWS)):
        out = {name: batch.column(name).to_pylist() for name in ("path", "height", "width")}
        out |= {"valid": [True] * batch.num_rows, "channels": [3] * batch.num_rows, "pixels": []}
        for data, channels in zip(batch.column("data").to_pylist(), batch.column("nChannels").to_pylist()):
            stored = np.frombuffer(data, np.uint8).reshape(-1, channels)
            rgb = np.repeat(stored, 3, axis=1) if channels == 1 else stored[:, 2::-1]
            out["pixels"].append(rgb.reshape(-1).astype(np.int32))
        yield _to_batch(out, DECODED_SCHEMA)


def decode_photos(photos: DataFrame) -> DataFrame:
    """Like ``decode_images``, for stores that hold JPEG photos next to PNG images.

    The content tells the format. JPEG photos go through Spark's image source; one
    without its end mark was cut short and isn't valid.
    """
    is_jpeg = jpeg.is_jpeg(F.col("content"))
    pictures = jpeg.pictures(photos)
    broken = photos.where(is_jpeg).select("path").join(pictures.select("path"), "path", "left_anti").select(
        "path", *(F.lit(None).cast(f.dataType).alias(f.name) for f in DECODED_SCHEMA.fields[1:]))
    return (decode_images(photos.where(~is_jpeg))
            .unionByName(pictures.select("path", "height", "width", "nChannels", "data").mapInArrow(_picture_batches, DECODED_SCHEMA))
            .unionByName(broken.withColumn("valid", F.lit(False))))


def resize_bilinear(rgb: np.ndarray, out_h: int = TARGET_SIZE, out_w: int = TARGET_SIZE) -> np.ndarray:
    """Bilinear resize sampling source row y*H/out_h and column x*W/out_w.

    No half-pixel offset, no anti-aliasing, neighbours past the edge clamp to
    it. Returns float32 of shape (out_h, out_w, c).

    Weights are whole numbers of 1/out_h and 1/out_w, and only the last division rounds. Equal values
    thus are equal floats, of which columnar files keep a short dictionary in place of each value.
    """
    (y0, y1, fy), (x0, x1, fx) = _neighbours(rgb.shape[0], out_h), _neighbours(rgb.shape[1], out_w)
    kind = np.min_scalar_type(255 * out_h * out_w)  # narrow numbers are faster
    fy, fx = fy.astype(kind)[:, None, None], fx.astype(kind)[None, :, None]
    upper, lower = rgb[y0], rgb[y1]
    top = upper[:, x0] * (out_w - fx) + upper[:, x1] * fx
    bottom = lower[:, x0] * (out_w - fx) + lower[:, x1] * fx
    return ((top * (out_h - fy) + bottom * fy) / (out_h * out_w)).astype(np.float32)


def _neighbours(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each output position the two nearest input positions, and the second one's weight in parts of ``n_out``."""
    first, weight = np.divmod(np.arange(n_out, dtype=np.int64) * n_in, n_out)
    return first, np.minimum(first + 1, n_in - 1), weight


def normalize(pixels: np.ndarray, mean: float = PIXEL_MEAN, scale: float = PIXEL_SCALE) -> np.ndarray:
    """(v - mean) / scale in 32-bit floats, the same for every channel."""
    return ((pixels.astype(np.float32) - np.float32(mean)) / np.float32(scale)).astype(np.float32)


def _tensor_batches(size: int, mean: float | None, scale: float | None):
    def run(batches):
        out = {"path": [], "pixels": []}
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rgb = _decode_or_none(content)
                if rgb is None:
                    continue
                tensor = resize_bilinear(rgb, size, size)
                if mean is not None:
                    tensor = normalize(tensor, mean, scale)
                out["path"].append(path)
                out["pixels"].append(tensor.reshape(-1))
                if len(out["path"]) >= TENSOR_BATCH_ROWS:
                    yield _to_batch(out, TENSOR_SCHEMA)
                    out = {"path": [], "pixels": []}
        if out["path"]:
            yield _to_batch(out, TENSOR_SCHEMA)
    return run


def _alike_together(image_files: DataFrame) -> DataFrame:
    """Paths and contents, within a partition in order of the pictures' width and height.

    Resized pictures of one size share most of their values. Next to each other they need a shorter dictionary
    in columnar files. The small stored files are sorted, not the pixels.
    """
    width_and_height = F.substring("content", 17, 8)  # of a PNG file
    return image_files.select("path", "content").sortWithinPartitions(width_and_height)


def resize_images(image_files: DataFrame, size: int = TARGET_SIZE) -> DataFrame:
    """Every decodable file resized to size x size x 3 floats, row-major RGB."""
    return _alike_together(image_files).mapInArrow(
        _tensor_batches(size, None, None), TENSOR_SCHEMA)


def prepared_tensors(image_files: DataFrame, size: int = TARGET_SIZE,
                     mean: float = PIXEL_MEAN, scale: float = PIXEL_SCALE) -> DataFrame:
    """Decode, resize and normalise in one Python pass, so tensors never
    cross back into the JVM between steps."""
    return _alike_together(image_files).mapInArrow(
        _tensor_batches(size, mean, scale), TENSOR_SCHEMA)


def normalize_pixels(resized: DataFrame, mean: float = PIXEL_MEAN, scale: float = PIXEL_SCALE) -> DataFrame:
    """(v - mean) / scale on a resized pixel column, as a JVM expression."""
    mean_c = F.lit(mean).cast("float")
    scale_c = F.lit(scale).cast("float")
    return resized.select("path", F.transform("pixels", lambda v: ((v - mean_c) / scale_c).cast("float"))
                          .alias("pixels"))


def content_digest(content: Column) -> Column:
    """Lower-case hex SHA-256 of the bytes."""
    return F.sha2(content, 256)


def duplicate_image_content(image_files: DataFrame) -> DataFrame:
    """Distinct non-empty contents stored under two or more paths.

    Hashing happens before the shuffle, so only (digest, path) rows move.
    """
    hashed = (image_files.where(F.octet_length("content") > 0)
              .select(content_digest(F.col("content")).alias("digest"), "path"))
    return (hashed.groupBy("digest")
            .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n_paths") >= 2))
