"""Structured Streaming versions of the jobs whose input arrives continuously.

* :func:`stream_audit_append` - normalize audit events and append them to the
  audit table, partitioned by local event date.  Each micro-batch drops ids
  that the target's partitions for the batch's dates already hold, so a
  batch replayed after a failure appends nothing twice and no dedup state
  has to be kept.
* :func:`stream_post_sales` - post checkout requests micro-batch by
  micro-batch.  Each batch publishes, beside its new sales and lines, the
  catalog stock and two small digests (the last sale per invoice day and the
  highest line id), which is all the next batch needs; each batch is written
  under its own folder with a manifest, so a replayed batch is recognised and
  skipped.
* :func:`stream_hourly_revenue` - hourly revenue and sale counts kept current
  with a watermark on the sales' local event time, emitted in update mode.

All three take the source folder or file, an output folder and a checkpoint
folder; by default both live under the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook import settings
from tillbook.functions.clock import local_date, local_time
from tillbook.operators.audit import normalize_audit
from tillbook.operators.ledger import items_digest, post_checkouts, sales_digest
from tillbook.session import joins_by_key, new_run_dir
from tillbook.sources import schemas
from tillbook.sources.storage import MANIFEST, is_missing_path, publish
from tillbook.sources.tables import Ledger, table_path


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern of a table for the file stream source.  The source needs
    a folder or a glob; a one-character class keeps the pattern matching the
    table alone whether it is stored as one file or as a folder of parts."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _folders(spark: SparkSession, job: str, out_dir: str | None,
             checkpoint_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or new_run_dir(spark, job)
    return out_dir, checkpoint_dir or f"{out_dir.rstrip('/')}/_checkpoint"


def _exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet data at ``path`` read with ``schema``, or None if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


# ---------------------------------------------------------------- audit

def stream_audit_append(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None,
                        tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Append normalized audit events to ``out_dir/pos_audit_logs``
    (partitioned by the events' local date); returns the appended table."""
    out_dir, checkpoint_dir = _folders(spark, "stream_audit", out_dir, checkpoint_dir)
    target = f"{out_dir.rstrip('/')}/pos_audit_logs"
    source = source or stream_source(data_dir, "pos_audit_logs")
    reader = spark.readStream.schema(schemas.AUDIT_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = normalize_audit(batch).withColumn("event_date", local_date("created_at", tz))
        stored = _exists(spark, target, "id bigint, event_date date")
        if stored is not None:
            # Copies share created_at, hence the date: only the batch's dates
            # of the stored table can hold an id of this batch.
            dates = [r["event_date"] for r in fresh.select("event_date").distinct().collect()]
            seen = stored.where(F.col("event_date").isin(dates)).select("event_date", "id")
            fresh = fresh.join(seen, ["event_date", "id"], "left_anti")
        fresh.write.mode("append").partitionBy("event_date").parquet(target)

    query = (events.writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = _exists(spark, target, schemas.AUDIT_LOGS)
    if result is None:
        return spark.createDataFrame([], schemas.AUDIT_LOGS)
    return result.select(*schemas.AUDIT_LOGS.fieldNames())


# ---------------------------------------------------------------- post sales

_OUTCOME_SCHEMA = ("seq bigint, accepted boolean, reason string, sale_id bigint, "
                   "invoice_no string, total bigint, change_amount bigint")


def _completed_batches(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of completed batches, one per batch id (the first completed
    attempt), in batch order.  Only manifests are read."""
    pattern = f"{out_dir.rstrip('/')}/batches/*/{MANIFEST}"
    try:
        manifests = (spark.read.schema("table_name string").json(pattern)
                     .select(F.input_file_name().alias("f")).distinct().collect())
    except AnalysisException as error:
        if is_missing_path(error):
            return []
        raise
    folders = sorted({r["f"].rsplit(f"/{MANIFEST}/", 1)[0] for r in manifests})
    chosen: dict[str, str] = {}
    for folder in folders:
        batch = folder.rsplit("/", 1)[-1].split("-", 1)[0]
        chosen.setdefault(batch, folder)
    return [chosen[b] for b in sorted(chosen)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@joins_by_key
def stream_post_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      checkpoint_dir: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None,
                      tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Post checkout requests as they arrive; returns all outcomes so far."""
    out_dir, checkpoint_dir = _folders(spark, "stream_post_sales", out_dir, checkpoint_dir)
    base = Ledger(spark, data_dir)
    source = source or stream_source(data_dir, "sale_requests")
    reader = spark.readStream.schema(schemas.SALE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source).where(F.col("op") == "create")

    def post(batch: DataFrame, batch_id: int) -> None:
        done = _completed_batches(spark, out_dir)
        tag = f"{batch_id:012d}"
        if any(d.rsplit("/", 1)[-1].startswith(tag + "-") for d in done):
            return
        if done:
            last = done[-1]
            sales = spark.read.parquet(f"{last}/sales_digest")
            items = spark.read.parquet(f"{last}/items_digest")
            products = spark.read.parquet(f"{last}/pos_products")
            earlier = _union([spark.read.parquet(f"{d}/outcomes").select("seq") for d in done])
            batch = batch.join(earlier, "seq", "left_anti")
        else:
            sales, items = sales_digest(base.sales), items_digest(base.items)
            products = base.products
        change = post_checkouts(batch, products, sales, base.users, items, tz, base.sale_counters)
        new_sales, new_items = change.tables["new_sales"], change.tables["new_sale_items"]
        publish({"outcomes": change.outcomes,
                 "new_sales": new_sales,
                 "new_sale_items": new_items,
                 "pos_products": change.tables["pos_products"],
                 "sales_digest": sales_digest(sales.unionByName(new_sales)),
                 "items_digest": items_digest(items.unionByName(new_items))},
                f"{out_dir.rstrip('/')}/batches/{tag}-{uuid.uuid4().hex}", count=False)

    query = (requests.writeStream.foreachBatch(post)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    done = _completed_batches(spark, out_dir)
    if not done:
        return spark.createDataFrame([], _OUTCOME_SCHEMA)
    return _union([spark.read.parquet(f"{d}/outcomes") for d in done])


# ---------------------------------------------------------------- hourly revenue

def stream_hourly_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint_dir: str | None = None, source: str | None = None,
                          lateness: str = "2 hours", max_files_per_trigger: int | None = None,
                          tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Hourly revenue per local hour window, kept current as sales arrive.

    Event time is the sale's local wall time; sales that come more than
    ``lateness`` behind the newest seen may be left out.  Each micro-batch appends the
    windows it changed, tagged with the batch id; the current figures are the
    latest row per window."""
    out_dir, checkpoint_dir = _folders(spark, "stream_hourly_revenue", out_dir, checkpoint_dir)
    updates = f"{out_dir.rstrip('/')}/window_updates"
    source = source or stream_source(data_dir, "pos_sales")
    reader = spark.readStream.schema(schemas.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sales = reader.parquet(source)
    windows = (sales.select("id", "total",
                            local_time("created_at", tz).cast("timestamp").alias("event_time"))
               # A row right at the watermark counts as late.
               .withWatermark("event_time", f"{lateness} 1 millisecond")
               .dropDuplicatesWithinWatermark(["id"])
               .groupBy(F.window("event_time", "1 hour"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("sale_count"),
                    F.sum("total").cast("bigint").alias("revenue")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      "sale_count", "revenue", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append").parquet(updates))

    query = (windows.writeStream.outputMode("update").foreachBatch(emit)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_windows(spark, updates)


def current_windows(spark: SparkSession, updates: str) -> DataFrame:
    """Latest figures per window from the appended window updates."""
    stored = _exists(spark, updates,
                     "window_start timestamp_ntz, sale_count bigint, revenue bigint, batch_id bigint")
    if stored is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, sale_count bigint, "
                                         "revenue bigint")
    latest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (stored.withColumn("__rn", F.row_number().over(latest)).where("__rn = 1")
            .select("window_start", "sale_count", "revenue"))
