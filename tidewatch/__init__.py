"""tidewatch: camera-event detection and routing on Spark.

Camera events name an image file. The jobs in this package drop events whose
image is missing, classify the image (from logged model outputs or a
caller-supplied model), route watchlist detections to photo alerts and
everything else to typed tracking documents, and compute the dashboard
statistics over them, in batch or as Structured Streaming queries.

Layout:

* ``sources``    -- table loading, label files, CSV drop folder, event topic
* ``functions``  -- column expressions (time, geo, text, score vectors, PNG)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- whole jobs taking ``(spark, tables_dir)``
* ``streaming``  -- Structured Streaming jobs and sinks
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python stages (pandas UDFs, mapInArrow) are pickled with their code, so
# executors run them without this package installed or shipped as a file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
