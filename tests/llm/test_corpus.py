import pyarrow as pa

from tallyard.llm.corpus import BATCH_BYTES_SETTING, SLICE_BYTES, limit_arrow_batch_size


def test_long_texts_arrive_in_size_limited_arrow_batches(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(0, 40, 1, 1).selectExpr(
        f"lpad(id, {SLICE_BYTES // 8}, 'a') AS text"
    )
    sizes = [
        batch.rows
        for batch in texts.mapInArrow(count_batch_rows, "rows long").collect()
    ]
    assert sum(sizes) == 40 and max(sizes) <= 8


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
