"""Plain-Python computations on the tables of the field deployment, used to check the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from plain import labels, read
from tidewatch.functions import png


def decodes(content: bytes) -> bool:
    """Whether a photo of these tables is whole: JPEG photos end with their end mark."""
    return content.endswith(b"\xff\xd9") if content.startswith(b"\xff\xd8\xff") else png.probe(content)[0]


def photos(folder: str) -> dict:
    """path -> (time stored, reason, label, probability) of every photo."""
    names, found = labels(folder), {}
    scores = read(folder, "field_scores").drop_duplicates("source_file").set_index("source_file")["scores"]
    for row in read(folder, "field_photos").itertuples():
        reason, label, probability = None, None, None
        vector = scores.get(row.path)
        if row.length == 0:
            reason = "empty_file"
        elif not decodes(row.content):
            reason = "unreadable_image"
        elif row.path not in scores.index:
            reason = "no_scores"
        elif vector is None or len(vector) != len(names) or np.isnan(vector).any():
            reason = "bad_scores"
        else:
            top = int(np.argmax(vector))
            label, probability = names[top], float(np.float32(vector[top]) * np.float32(100))
        found[row.path] = (row.modified, reason, label, probability)
    return found


def route(reason: str | None, label: str | None) -> str:
    return "reject" if reason else "alert" if label == "speedboat" else "track"


def messages(folder: str) -> pd.DataFrame:
    return read(folder, "field_messages")
