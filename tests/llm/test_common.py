"""Batches of the training-data operators."""

from clickwave.llm import common


def test_long_rows_come_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('x', 10000) AS text")

    def make():
        return lambda batch: common.record_batch(first=batch.column("id")[:1], rows=[batch.num_rows], size=[batch.nbytes])

    found = common.map_batches(docs, make, "first long, rows long, size long").orderBy("first").collect()
    assert sum(r.rows for r in found) == 3000
    assert [r.first for r in found] == [sum(r.rows for r in found[:i]) for i in range(len(found))]
    assert max(r.size for r in found) <= common.BATCH_BYTES
