import pyarrow as pa
from pyspark.sql import functions as F

from matchframe.llm.frames import BATCH_BYTES, checkpoint_to_storage


def test_checkpoint_limits_arrow_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(0, 40, 1, 1).select(F.rpad("id", 2**20, "x"))
    batch_sizes = checkpoint_to_storage(
        texts_df.mapInArrow(get_batch_sizes, "size bigint")
    ).collect()
    assert (
        len(batch_sizes) == 3
        and max(size for (size,) in batch_sizes) < BATCH_BYTES + 2**20
    )
    assert spark.conf.get(config_key) == original_value
