from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from estrella.llm.tables import stored


def test_a_task_writes_what_it_gathered_before_it_gets_large(spark):
    rows = stored(spark.range(0, 4_000_000, 1, 1).select(F.xxhash64("id").alias("number")), "row-groups")
    assert rows.count() == 4_000_000
    (file,) = (Path(name.removeprefix("file:")) for name in rows.inputFiles())
    written = pq.ParquetFile(file).metadata
    assert max(written.row_group(i).total_byte_size for i in range(written.num_row_groups)) < 24 << 20
