"""A small PNG reader used inside Arrow-batched image stages.

The image store holds PNG files as a binary column, and no image library is
available to the Python workers, so this module reads the format directly:
chunks, zlib, scanline filters and colour types. It is called once per
distinct stored file inside ``mapInArrow``/pandas UDF tasks, never on the
driver.

Supported: bit depths 1, 2, 4, 8 and 16; grey, grey+alpha, RGB, RGBA and
palette images; non-interlaced and Adam7-interlaced layouts. Anything else,
and any file whose pixel data is incomplete, raises ``PngError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# PNG colour type -> (samples per pixel, mode name used in reports).
COLOUR_TYPES = {0: (1, "grey"), 2: (3, "rgb"), 3: (1, "palette"), 4: (2, "grey_alpha"), 6: (4, "rgba")}
ALLOWED_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class PngError(ValueError):
    """The bytes are not a complete, decodable PNG image."""


def read_header(data: bytes) -> tuple[int, int, int, int, int]:
    """(width, height, bit depth, colour type, interlace) from the IHDR chunk."""
    if len(data) < 33 or data[:8] != SIGNATURE or data[12:16] != b"IHDR":
        raise PngError("not a PNG image")
    width, height, depth, ctype, comp, filt, interlace = struct.unpack(">IIBBBBB", data[16:29])
    if width == 0 or height == 0 or ctype not in COLOUR_TYPES or depth not in ALLOWED_DEPTHS[ctype]:
        raise PngError("unsupported PNG header")
    if comp != 0 or filt != 0 or interlace not in (0, 1):
        raise PngError("unsupported PNG header")
    return width, height, depth, ctype, interlace


def _chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            return  # cut short: the caller decides whether enough pixel data arrived
        yield ctype, data[pos + 8:end]
        if ctype == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, height: int, rowbytes: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, rowbytes + 1)
    kinds = rows[:, 0]
    if int(kinds.max(initial=0)) > 4:
        raise PngError("bad scanline filter")
    out = rows[:, 1:].copy()
    prev = np.zeros(rowbytes, dtype=np.uint8)
    for y in range(height):
        kind = kinds[y]
        line = out[y]
        if kind == 1:
            line[:] = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1) \
                if rowbytes % bpp == 0 else _sub_slow(line, bpp)
        elif kind == 2:
            line += prev
        elif kind == 3:
            line[:] = _average(line.tolist(), prev.tolist(), bpp)
        elif kind == 4:
            line[:] = _paeth(line.tolist(), prev.tolist(), bpp)
        prev = line
    return out


def _sub_slow(line: np.ndarray, bpp: int) -> np.ndarray:
    cur = line.tolist()
    for i in range(bpp, len(cur)):
        cur[i] = (cur[i] + cur[i - bpp]) & 0xFF
    return np.asarray(cur, dtype=np.uint8)


def _average(cur: list, prev: list, bpp: int) -> list:
    for i in range(len(cur)):
        left = cur[i - bpp] if i >= bpp else 0
        cur[i] = (cur[i] + ((left + prev[i]) >> 1)) & 0xFF
    return cur


def _paeth(cur: list, prev: list, bpp: int) -> list:
    for i in range(len(cur)):
        a = cur[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        p = a + b - c
        pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
        pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
        cur[i] = (cur[i] + pred) & 0xFF
    return cur


def _samples(rows: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Scanline bytes to an (h, w, channels) array of sample values."""
    height = rows.shape[0]
    if depth == 8:
        return rows[:, :width * channels].reshape(height, width, channels)
    if depth == 16:
        wide = rows[:, :width * channels * 2].reshape(height, width * channels, 2).astype(np.uint16)
        return ((wide[:, :, 0] << 8) | wide[:, :, 1]).reshape(height, width, channels)
    bits = np.unpackbits(rows, axis=1)
    bits = bits[:, :width * depth].reshape(height, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (bits * weights).sum(axis=2, dtype=np.uint16).astype(np.uint8).reshape(height, width, 1)


def _pass_size(width: int, height: int, xs: int, ys: int, dx: int, dy: int) -> tuple[int, int]:
    return (max(0, (width - xs + dx - 1) // dx), max(0, (height - ys + dy - 1) // dy))


def decode(data: bytes) -> tuple[str, np.ndarray]:
    """Decode a PNG to (stored mode, RGB uint8 array of shape (h, w, 3)).

    Grey is widened to three channels, alpha is dropped, 16-bit samples keep
    their high byte and low-depth grey is scaled to 0-255.
    """
    width, height, depth, ctype, interlace = read_header(data)
    channels, mode = COLOUR_TYPES[ctype]
    palette = None
    compressed = []
    for kind, body in _chunks(data):
        if kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8)[: len(body) // 3 * 3].reshape(-1, 3)
        elif kind == b"IDAT":
            compressed.append(body)
    if not compressed:
        raise PngError("no pixel data")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(compressed))
    except zlib.error as exc:
        raise PngError("corrupt pixel data") from exc
    if not inflater.eof:
        raise PngError("truncated pixel data")
    bpp = max(1, channels * depth // 8)

    def rowbytes(w: int) -> int:
        return (w * channels * depth + 7) // 8

    if interlace == 0:
        need = height * (rowbytes(width) + 1)
        if len(raw) < need:
            raise PngError("truncated pixel data")
        buf = np.frombuffer(raw, dtype=np.uint8, count=need)
        samples = _samples(_unfilter(buf, height, rowbytes(width), bpp), width, depth, channels)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint16 if depth == 16 else np.uint8)
        pos = 0
        for xs, ys, dx, dy in ADAM7:
            pw, ph = _pass_size(width, height, xs, ys, dx, dy)
            if pw == 0 or ph == 0:
                continue
            need = ph * (rowbytes(pw) + 1)
            if pos + need > len(raw):
                raise PngError("truncated pixel data")
            part = np.frombuffer(raw, dtype=np.uint8, count=need, offset=pos)
            pos += need
            samples[ys::dy, xs::dx] = _samples(_unfilter(part, ph, rowbytes(pw), bpp), pw, depth, channels)
    if depth == 16:
        samples = (samples >> 8).astype(np.uint8)
    elif depth < 8 and ctype == 0:
        samples = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if ctype == 3:
        if palette is None or int(samples.max(initial=0)) >= len(palette):
            raise PngError("bad palette")
        return mode, palette[samples[:, :, 0]]
    if channels in (1, 2):
        return mode, np.repeat(samples[:, :, :1], 3, axis=2)
    return mode, np.ascontiguousarray(samples[:, :, :3])


def probe(data: bytes | None) -> tuple[bool, int | None, int | None, str | None]:
    """(decodable, width, height, stored mode) without raising."""
    if not data:
        return False, None, None, None
    try:
        mode, rgb = decode(bytes(data))
    except (PngError, ValueError, struct.error):
        return False, None, None, None
    return True, int(rgb.shape[1]), int(rgb.shape[0]), mode
