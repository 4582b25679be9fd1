"""Binary topic messages, good ones and ones damaged for the test, against an encoder in plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.schemas import EVENT_FIELDS
from tidewatch.sources.binary_topic import decode_batch, decoded_events

HEADER = b"\x00\x00\x00\x00\x01"


def size(number):
    number, out = 2 * number if number >= 0 else -2 * number - 1, b""
    while number > 0x7F:
        out, number = out + bytes([number & 0x7F | 0x80]), number >> 7
    return out + bytes([number])


def body(*texts):
    return b"".join(size(len(t.encode())) + t.encode() for t in texts)


def decode(spark, values):
    messages = spark.createDataFrame([(i, f"k{i}", v) for i, v in enumerate(values)], "msg_offset long, key string, value binary")
    return [tuple(r)[2:-1] for r in decoded_events(messages).orderBy("msg_offset").collect()]


def test_damaged_messages(spark, tmp_path):
    good = body("cam", "", "1.5", "x" * 63, "é" * 40, "y" * 20000)
    none = (None,) * 6
    cases = [
        (HEADER + good, ("cam", "", "1.5", "x" * 63, "é" * 40, "y" * 20000, None)),
        (HEADER + body(*[""] * 6), ("",) * 6 + (None,)),
        (None, none + ("bad_header",)),
        (b"", none + ("bad_header",)),
        (HEADER[:4], none + ("bad_header",)),
        (b"\x00\x00\x00\x00\x02" + good, none + ("bad_header",)),
        (HEADER, none + ("bad_body",)),
        (HEADER + good[:-1], none + ("bad_body",)),
        (HEADER + good + b"\x00", none + ("bad_body",)),
        (HEADER + body(*"abcde"), none + ("bad_body",)),
        (HEADER + body(*"abcde") + size(-1), none + ("bad_body",)),
        (HEADER + body(*"abcde") + size(2**33), none + ("bad_body",)),
        (HEADER + body(*"abcde") + b"\xff" * 12, none + ("bad_body",)),
        (HEADER + body(*"abcde") + b"\x02\xff", none + ("bad_body",)),  # not UTF-8
    ]
    assert decode(spark, [value for value, _ in cases]) == [want for _, want in cases]

    messages = spark.createDataFrame([(i, None, v) for i, (v, _) in enumerate(cases)], "msg_offset long, key string, value binary")
    for _ in range(2):  # a batch tried again
        assert decode_batch(messages, str(tmp_path), 3).count() == len(cases)
        kept = {r.msg_offset: r.value for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
        assert kept == {i: v for i, (v, want) in enumerate(cases) if want[-1]}
        assert spark.read.parquet(f"{tmp_path}/events").columns[:-1] == ["msg_offset", "key", *EVENT_FIELDS]


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=6, max_size=6), min_size=20, max_size=40))
def test_any_texts_come_back(spark, rows):
    assert decode(spark, [HEADER + body(*texts) for texts in rows]) == [(*texts, None) for texts in rows]
