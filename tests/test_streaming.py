"""Streaming jobs: a restart on the same checkpoint resumes, and replayed batches change nothing."""

import pytest

from cuspide.streaming import jobs as streaming

RESTARTABLE = [
    streaming.stream_billing_by_office_month,
    streaming.stream_reinvoicing_netting,
    streaming.stream_dedup_line_professionals,
    streaming.stream_late_line_alerts,
    streaming.stream_patient_upserts,
]


@pytest.mark.parametrize("job", RESTARTABLE, ids=lambda j: j.__name__)
def test_restart_on_same_checkpoint_changes_nothing(spark, small_dir, scratch, job):
    first = sorted(map(tuple, job(spark, small_dir, output_dir=scratch).collect()), key=repr)
    second = sorted(map(tuple, job(spark, small_dir, output_dir=scratch).collect()), key=repr)
    assert first == second and first


def test_keyed_table_skips_a_replayed_batch(spark, scratch):
    table = streaming.KeyedTable(spark, f"{scratch}/t", ["k"])
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    table.upsert(batch, 0)
    table.upsert(spark.createDataFrame([(2, "c"), (None, "n")], "k long, v string"), 1)
    table.upsert(spark.createDataFrame([(2, "zzz")], "k long, v string"), 1)
    rows = sorted(map(tuple, table.current().collect()), key=repr)
    assert rows == sorted([(1, "a"), (2, "c"), (None, "n")], key=repr)
    table.upsert(spark.createDataFrame([(None, "m")], "k long, v string"), 2)
    rows = sorted(map(tuple, table.current().collect()), key=repr)
    assert rows == sorted([(1, "a"), (2, "c"), (None, "m")], key=repr)


def test_patient_ids_stay_stable(spark, small_dir, scratch):
    streaming.stream_patient_upserts(spark, small_dir, output_dir=scratch)
    table = streaming.KeyedTable(spark, f"{scratch}/table", ["patient_id"])
    ids = table.current().select("patient_id", "patient_dim_id").collect()
    assert len({r[1] for r in ids}) == len(ids)
    streaming.stream_patient_upserts(spark, small_dir, output_dir=scratch)
    again = table.current().select("patient_id", "patient_dim_id").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, ids))
