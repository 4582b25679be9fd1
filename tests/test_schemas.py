"""The tables and the detection result agree with the declared schemas."""

from tidewatch import schemas
from tidewatch.plans import detection
from tidewatch.sources.tables import Tables


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_tables_match_declared_schemas(spark, odd):
    t = Tables(spark, odd)
    assert _shape(t.camera_events.schema) == _shape(schemas.TOPIC_MESSAGE)
    assert _shape(t.image_files.schema) == _shape(schemas.IMAGE_FILE)
    assert _shape(t.model_outputs.schema) == _shape(schemas.MODEL_OUTPUT)
    assert _shape(t.spool_files.schema) == _shape(schemas.SPOOL_FILE)
    assert _shape(t.label_files.schema) == _shape(schemas.LABEL_FILE)


def test_detection_result_schema(spark, sf001):
    got = detection.detection_batch(spark, sf001)
    assert _shape(got.schema) == _shape(schemas.DETECTION)
