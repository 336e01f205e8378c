"""Test lossless, size-bounded rebatching and array aggregation across partitions."""

import numpy as np
import pyarrow as pa

from tallyguard.llm import tasks


def test_rebatching_preserves_all_texts():
    texts = ["x" * length for length in [0] * 40 + [5000, 10, 700, 700, 700, 3]]
    input_batches = [
        pa.record_batch({"text": texts[start : start + 7]}) for start in range(0, 46, 7)
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in tasks.rebatch_by_text_size(input_batches, 1000)
    ]
    assert [text for batch in output_batches for text in batch] == texts
    assert list(map(len, output_batches)) == [16, 16, 9, 3, 2]


def test_sums_partitions_with_multilevel_aggregation(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_FAN_IN", 2)

    def count_ids(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        return np.bincount(ids % 20_000, minlength=20_000)

    total = tasks.sum_over_partitions(
        spark.range(0, 60_000, numPartitions=5), count_ids, (4, 5000)
    )
    assert total.shape == (4, 5000) and (total == 3).all()
