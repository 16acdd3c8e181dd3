import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, length

from crowdtone.llm import queries
from crowdtone.llm.execution import use_sequential_reads, use_small_batches
from tests.llm import corpus
from tests.llm.corpus import make_document


def get_off_heap_bytes(spark) -> int:
    java = spark.sparkContext._jvm.java
    bean_class = java.lang.Class.forName("java.lang.management.BufferPoolMXBean")
    pools = java.lang.management.ManagementFactory.getPlatformMXBeans(bean_class)
    gateway = spark.sparkContext._gateway
    get_memory_used = bean_class.getMethod(
        "getMemoryUsed", gateway.new_array(java.lang.Class, 0)
    )
    return sum(
        get_memory_used.invoke(pool, gateway.new_array(java.lang.Object, 0))
        for pool in pools
    )


def test_reading_corpus_does_not_retain_text_off_heap(spark, tmp_path):
    # 40 MB of incompressible synthetic text in a single row group.
    rows = [
        make_document(n, random.Random(n).randbytes(5_000).hex()) for n in range(4_000)
    ]
    docs_df = queries.read_table(
        spark.newSession(), corpus.write_documents(tmp_path, rows)
    )
    baseline_bytes = get_off_heap_bytes(spark)
    assert docs_df.select(F.sum(length("text"))).first()[0] == 40_000_000
    assert get_off_heap_bytes(spark) - baseline_bytes < 30_000_000


def test_arrow_batches_are_limited_to_about_half_a_megabyte(spark):
    session = spark.newSession()
    use_small_batches(session)

    @arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = session.range(0, 3_000, 1, 1).select(
        expr("lpad(id, 1000, 'x')").alias("text")
    )
    assert texts_df.select(F.max(get_batch_bytes("text"))).first()[0] < 600_000


def test_preserves_explicit_session_settings(spark):
    session = spark.newSession()
    explicit_settings = {
        "parquet.hadoop.vectored.io.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    for key, value in explicit_settings.items():
        session.conf.set(key, value)
    use_sequential_reads(session)
    use_small_batches(session)
    assert {
        key: session.conf.get(key) for key in explicit_settings
    } == explicit_settings
