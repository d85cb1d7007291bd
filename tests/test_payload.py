"""Which payloads decode, and which fields count as empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from quillstream.functions.payload import json_falsy, parse_payload
from quillstream.sources.topics import table_topic_stream
from quillstream.streaming.runner import run_available


def test_only_whole_json_objects_decode(spark):
    # Payloads made up for the test.
    good = ['{"author_id":"a"}', '{"author_id":5} ', '{}', '{"author_id":"a","author_id":"b"}']
    bad = ['{"author_id":"a"} junk', '{"author_id":"a"}{"author_id":"b"}', '{"author_id":"a"},{}', "{'author_id':'a'}", '{"author_id":NaN}',
           "[1]", "null", "[{}]", "{}] junk", "{oops", '""', None]
    df = spark.createDataFrame([(p,) for p in good + bad], "payload string")
    decoded = {r.payload for r in parse_payload(df, ["author_id"]).where("decodable").collect()}
    assert decoded == set(good)


def test_empty_arrays_and_objects_are_values(spark):
    df = spark.createDataFrame([(v,) for v in ("[]", "{}", '""', "0", "false", "null", '"[]"')], "j string")
    value = F.parse_json("j")
    falsy = json_falsy(value.cast("string"), F.schema_of_variant(value))
    assert [r[0] for r in df.select(falsy).collect()] == [False, False, True, True, True, True, False]


def test_a_topic_table_streams_as_a_file_and_as_a_folder(spark, small_tables, tmp_path):
    rows = spark.read.parquet(f"{small_tables}/topic_records.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/topic_records.parquet")
    for at, folder in enumerate((small_tables, str(tmp_path))):
        out = f"{tmp_path}/out{at}"
        run_available(table_topic_stream(spark, folder, "topic_records").writeStream.format("parquet").option("path", out),
                      f"{tmp_path}/checkpoint{at}")
        assert spark.read.parquet(out).count() == rows.count()
