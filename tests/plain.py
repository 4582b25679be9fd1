"""Plain-Python computations of what the Spark jobs return, used to check them."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tidewatch.functions import png


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def label_lines(body: str) -> list[str]:
    if body.startswith("\ufeff"):
        body = body[1:]
    parts = body.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def labels(folder: str, file_name: str = "labels-main.txt") -> list[str]:
    lf = read(folder, "label_files")
    return label_lines(lf.loc[lf.file_name == file_name, "body"].iloc[0])


def detections(folder: str, watchlist=("speedboat",)) -> pd.DataFrame:
    """One row per kept message, as the detection job defines it."""
    events = read(folder, "camera_events")
    verdict = verdicts(folder)
    rows = []
    for rec in events.itertuples(index=False):
        if rec.source_file is None or rec.source_file not in verdict:
            continue
        reason, label, prob = verdict[rec.source_file]
        route = "reject" if reason else ("alert" if label in watchlist else "track")
        rows.append((rec.msg_offset, rec.camera_id, route, label, prob, reason))
    return pd.DataFrame(rows, columns=["msg_offset", "camera_id", "route", "label", "probability", "reason"])


def verdicts(folder: str) -> dict:
    """path -> (reason, label, probability) for every stored file."""
    files = read(folder, "image_files")
    outputs = read(folder, "model_outputs").drop_duplicates("source_file").set_index("source_file")["scores"]
    names = labels(folder)
    verdict = {}
    for path, length, content in zip(files.path, files.length, files.content):
        if length == 0:
            verdict[path] = ("empty_file", None, None)
        elif not png.probe(content)[0]:
            verdict[path] = ("unreadable_image", None, None)
        elif path not in outputs.index:
            verdict[path] = ("no_scores", None, None)
        else:
            v = outputs[path]
            if v is None or len(v) == 0 or np.isnan(np.asarray(v, dtype=np.float32)).any() or len(v) != len(names):
                verdict[path] = ("bad_scores", None, None)
            else:
                arr = np.asarray(v, dtype=np.float32)
                idx = int(np.argmax(arr))
                verdict[path] = (None, names[idx], np.float32(arr[idx]) * np.float32(100))
    return verdict
