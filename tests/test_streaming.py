"""Streams equal their batch jobs, over several micro-batches and after a
restart from the checkpoint."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillbook.operators.audit import normalize_audit
from tillbook.sources.tables import read_table
from tillbook.streaming import jobs as S

from support import data_dir


def split_table(src: str, dest: str, order: str, parts: int, repeat_last: bool = True) -> None:
    """Write ``src`` as ``parts`` files in ``order`` order; each file after the
    first also repeats the previous file's last row (a delivery retry)."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    previous_last = None
    for k in range(parts):
        chunk = table.slice(k * step, step)
        if chunk.num_rows == 0:
            continue
        if repeat_last and previous_last is not None:
            chunk = pa.concat_tables([previous_last, chunk])
        pq.write_table(chunk, os.path.join(dest, f"part-{k:03d}.parquet"))
        previous_last = chunk.slice(chunk.num_rows - 1, 1)


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[df.columns.index(key)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_audit_equals_batch_across_batches_and_restart(spark, folder, scratch_dir):
    path = data_dir(folder)
    src = os.path.join(scratch_dir, "audit_in")
    split_table(f"{path}/pos_audit_logs.parquet", src, "id", 4)
    out = os.path.join(scratch_dir, "audit_out")
    first = S.stream_audit_append(spark, path, out, source=src, max_files_per_trigger=1)
    want = rows(normalize_audit(read_table(spark, path, "pos_audit_logs")), "id")
    assert rows(first, "id") == want
    again = S.stream_audit_append(spark, path, out, source=src, max_files_per_trigger=1)
    assert rows(again, "id") == want


def test_stream_hourly_revenue_never_exceeds_batch(spark, scratch_dir):
    from pyspark.sql import functions as F
    from tillbook.functions.clock import local_time
    path = data_dir("sf0.001")
    src = os.path.join(scratch_dir, "sales_in")
    split_table(f"{path}/pos_sales.parquet", src, "id", 4)
    out = os.path.join(scratch_dir, "revenue_out")
    streamed = {r["window_start"]: (r["sale_count"], r["revenue"]) for r in
                S.stream_hourly_revenue(spark, path, out, source=src,
                                        max_files_per_trigger=1).collect()}
    sales = read_table(spark, path, "pos_sales")
    batch = {r["w"]: (r["n"], r["s"]) for r in sales.groupBy(
        F.date_trunc("hour", local_time("created_at")).cast("timestamp_ntz").alias("w"))
        .agg(F.count("*").alias("n"), F.sum("total").alias("s")).collect()}
    assert set(streamed) <= set(batch)
    for w, (n, s) in streamed.items():
        assert n <= batch[w][0] and s <= batch[w][1]
    counted = sum(n for n, _ in streamed.values())
    assert counted >= 0.9 * sum(n for n, _ in batch.values())
    restarted = {r["window_start"]: (r["sale_count"], r["revenue"]) for r in
                 S.stream_hourly_revenue(spark, path, out, source=src,
                                         max_files_per_trigger=1).collect()}
    assert restarted == streamed
