from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from spokehouse.llm.runtime import (
    BATCH_BYTES,
    bounded_sample,
    prepare_workers,
    temporary_workspace,
)
from spokehouse.sources.scratch import get_shared_folder
from tests.builders import values


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    prepare_workers(spark)
    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert max(values(sizes, "size")) < 1.1 * BATCH_BYTES


def test_temporary_workspace_uses_shared_folder_and_is_deleted_on_exit(spark):
    with temporary_workspace(spark) as workspace:
        df, metrics = workspace.measure(spark.range(5), total="sum(id)")
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert metrics == {"rows": 5, "total": 10}
        assert file.exists() and file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not file.exists()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = values(bounded_sample(spark.range(5000), "id", 100), "id")
    assert len(sample) == 100 and sample == values(
        bounded_sample(spark.range(5000).repartition(3), "id", 100), "id"
    )
    assert values(bounded_sample(spark.range(7), "id", 100), "id") == list(range(7))
