"""The upsert log: latest row per key, level read cost, replays and half-written snapshots."""

from __future__ import annotations

import os
import random

from estrella.streaming.sinks import UpsertLog

SCHEMA = "id BIGINT, note STRING"


def test_reads_stay_level_and_right_over_many_batches(spark, workdir):
    log = UpsertLog(f"{workdir}/log", ["id"], batches_per_chapter=4)
    schema = spark.createDataFrame([], SCHEMA).schema
    assert log.read(spark, schema).collect() == []
    rng, expected, folders = random.Random(1), {}, []
    for epoch in range(22):
        if epoch in (8, 9):  # batches without a change are not written, even at a chapter's start
            continue
        rows = {rng.randrange(12): rng.choice([None, f"at {epoch}"]) for _ in range(3)}
        batch = spark.createDataFrame(list(rows.items()), SCHEMA).coalesce(1)
        for _ in range(2 if epoch % 4 == 0 else 1):  # replayed
            log(batch, epoch)
        expected |= rows
        now = log.read(spark, schema)
        folders.append(len({os.path.dirname(f) for f in now.inputFiles()}))
        if epoch % 3 == 0 or epoch == 21:
            assert {r.id: r.note for r in now.collect()} == expected
    assert max(folders) <= 5  # one snapshot and four batches


def test_a_snapshot_cut_short_is_written_again(spark, workdir):
    log = UpsertLog(f"{workdir}/log", ["id"], batches_per_chapter=2)
    schema = spark.createDataFrame([], SCHEMA).schema
    for epoch in range(2):
        log(spark.createDataFrame([(epoch, "old")], SCHEMA), epoch)
    # A run that ended while it wrote the snapshot: part of the rows, no mark of success.
    part = spark.createDataFrame([(0, "old")], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    part.parquet(f"{workdir}/log/chapter-000000001/batch_epoch=-1")
    assert sorted(r.id for r in log.read(spark, schema).collect()) == [0, 1]
    log(spark.createDataFrame([(2, "new")], SCHEMA), 2)
    assert sorted(r.id for r in log.read(spark, schema).collect()) == [0, 1, 2]
