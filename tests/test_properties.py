"""Property checks of the score-vector expressions against NumPy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import scores as S

vectors = st.lists(st.lists(st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0, -1.0, 3.5]), min_size=1, max_size=12),
                   min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(vectors)
def test_top_index_and_confidence_match_numpy(spark, batch):
    schema = T.StructType([T.StructField("i", T.IntegerType()),
                           T.StructField("scores", T.ArrayType(T.FloatType()))])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], schema)
    rows = df.select("i", S.top_index(F.col("scores")).alias("top"),
                     S.confidence_percent(F.col("scores")).alias("p"),
                     S.runner_up_index(F.col("scores"), S.top_index(F.col("scores"))).alias("second")).collect()
    for row in rows:
        arr = np.asarray(batch[row.i], dtype=np.float32)
        assert row.top == int(np.argmax(arr))
        assert np.float32(row.p) == arr.max() * np.float32(100)
        if len(arr) > 1:
            rest = arr.copy()
            rest[row.top] = -np.inf
            assert row.second == int(np.argmax(rest))


def test_confidence_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (9.999,), (10.0,), (55.5,), (99.99,), (100.0,)], "p float")
    bands = [r.b for r in df.select(S.confidence_band(F.col("p")).alias("b")).collect()]
    assert bands == [0, 0, 1, 5, 9, 9]
