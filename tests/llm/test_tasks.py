import pyarrow as pa
from pyspark.sql import functions as F

from holdfast.llm.tasks import BATCH_SETTING, map_batches, map_texts, prepare_workers
from tests.support import collect_tuples


def make_long_texts(spark):
    return spark.range(0, 2000, numPartitions=1).select(
        "id", F.repeat(F.lit("x"), F.col("id") * 10).alias("text")
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    row_counts, measure_batches = zip(
        *collect_tuples(
            map_batches(
                make_long_texts(spark), measure_batches, "rows long, bytes long"
            )
        )
    )
    assert sum(row_counts) == 2000 and max(measure_batches) < 4 << 20


def test_map_texts_preserves_row_alignment_across_batches(spark):
    length = map_texts(
        "text", lambda texts: [len(text) for text in texts.to_pylist()], "long"
    )
    assert sorted(
        collect_tuples(make_long_texts(spark).select("id", length.alias("length")))
    ) == [(n, n * 10) for n in range(2000)]


def test_prepare_workers_preserves_session_batch_limit(spark, settings):
    settings({BATCH_SETTING: "1m"})
    configured_limit = spark.conf.get(BATCH_SETTING)
    prepare_workers()
    assert spark.conf.get(BATCH_SETTING) == configured_limit
