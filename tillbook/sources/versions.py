"""New versions of a ledger that share the unchanged data with older ones.

A version is a data folder with the tables, or days of sales, that changed, and a
list of layers that says where the rest lies.  A table is all its layers together:
each names a folder and what later layers replace there: whole local dates, or, in a
table that isn't stored by date, single sales, whose ids the later versions list.  Jobs
read a version like any other data folder.  Older versions stay as they are, so
their folders must be kept as long as newer ones name them; ``ingest_ledger`` makes
one folder of them all.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.clock import PARTITION_DATE
from tillbook.sources.storage import is_missing_path, publish, read_manifest

LAYERS = "_layers"
_SCHEMA = "table_name string, place int, root string, replaced array<date>, by_date boolean, lists array<string>"

#: The ids of stored sales that a version replaces or removes, and whether their lines go too.
REPLACED_SALES = "replaced_sales"


@dataclass(frozen=True)
class Layer:
    """``by_date``: written by local date by a change job, perhaps without any row.
    ``lists``: the versions that list sales which they replace here."""

    root: str
    replaced: tuple[date, ...] = ()
    by_date: bool = False
    lists: tuple[str, ...] = ()

    def without(self, dates: list[date]) -> Layer:
        return replace(self, replaced=tuple(sorted({*self.replaced, *dates})))

    def without_sales(self, version: str) -> Layer:
        return replace(self, lists=(*self.lists, version))

    def schema(self, declared: T.StructType) -> T.StructType:
        return T.StructType([*declared, T.StructField(PARTITION_DATE, T.DateType())]) if self.by_date else declared

    def rows(self, df: DataFrame) -> DataFrame:
        """The rows of the layer's table ``df`` that later layers leave."""
        if self.replaced:
            day = F.col(PARTITION_DATE)
            df = df.where(day.isNull() | ~day.isin(*self.replaced))
        if self.lists:
            listed = df.sparkSession.read.schema("sale_id bigint, lines_too boolean").parquet(
                *[f"{version.rstrip('/')}/{REPLACED_SALES}" for version in self.lists])
            lines = "sale_id" in df.columns
            gone = (listed.where("lines_too") if lines else listed).select(F.col("sale_id").alias("sale_id" if lines else "id"))
            df = df.join(gone, gone.columns, "left_anti").select(*df.columns)
        return df


def read_layers(spark: SparkSession, folder: str) -> dict[str, list[Layer]]:
    """The layers of each table of a version; none if ``folder`` is a plain data
    folder.  An unfinished version raises ``IncompleteOutput``."""
    try:
        rows = spark.read.schema(_SCHEMA).json(f"{folder.rstrip('/')}/{LAYERS}").collect()
    except AnalysisException as error:
        if is_missing_path(error):
            return {}
        raise
    read_manifest(spark, folder)
    layers: dict[str, list[Layer]] = {}
    for r in sorted(rows, key=lambda r: (r["table_name"], r["place"])):
        layers.setdefault(r["table_name"], []).append(Layer(r["root"], tuple(r["replaced"]), r["by_date"], tuple(r["lists"] or ())))
    return layers


def publish_version(spark: SparkSession, layers: dict[str, list[Layer]], out_dir: str, *,
                    others: dict[str, DataFrame] | None = None, whole: dict[str, DataFrame] | None = None,
                    more: dict[str, DataFrame] | None = None,
                    days: dict[str, tuple[DataFrame, list[date] | None]] | None = None,
                    sales: DataFrame | None = None, without: Collection[str] = ()) -> None:
    """Write a version that follows the one with ``layers`` to ``out_dir``.

    ``whole`` tables replace the old ones, and ``more`` has rows to append.
    ``days`` has rows with a ``local_date`` that replace all rows of the given dates
    (None: of every date) and are added on others.  ``sales`` lists stored sales
    (``sale_id``, ``lines_too``) whose rows the tables ``without`` no longer hold.
    ``others`` are tables beside the ledger.  The manifest comes last, so the version is seen as a whole or not at all."""
    others, whole, more, days = others or {}, whole or {}, more or {}, days or {}
    layers = {name: [x.without_sales(out_dir) for x in parts] if name in without else parts for name, parts in layers.items()}
    new, own = dict(layers), Layer(out_dir)
    for name in whole:
        new[name] = [own]
    for name in more:
        new[name] = [*layers.get(name, []), own]
    for name, (_, dates) in days.items():
        new[name] = [*([] if dates is None else [x.without(dates) for x in layers[name]]), replace(own, by_date=True)]
    rows = [(name, i, x.root, list(x.replaced), x.by_date, list(x.lists)) for name, parts in new.items() for i, x in enumerate(parts)]
    (spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/{LAYERS}"))
    stored = {**{n: df for n, (df, _) in days.items()}, **whole, **more}
    if without:
        others = {**others, REPLACED_SALES: sales}
    publish({**{f"{n}.parquet": df for n, df in stored.items()}, **others}, out_dir, count=False,
            partition_by={f"{n}.parquet": [PARTITION_DATE] for n in days})
