"""Streaming upsert of revenue loads and the tables derived from them.

Loads arrive as Parquet files in a folder, in any order and batch size.
Each micro-batch (``foreachBatch``) sets rejects aside and adds its loads to the
current table; state-month totals and the quarterly index per entity are computed
again for the years or entities that the batch touched.  All tables only grow, and
readers keep the newest rows.  Every write can be repeated and the stream's checkpoint
holds the progress, so a stop and restart at any point loses no load and counts none twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.functions.numeric import strict_sum
from erario.functions.periods import month_from_parts
from erario.operators.versions import latest_rows
from erario.plans import analyses
from erario.plans.panel import apply_swap, sheet_rows
from erario.presets import INDEX_AFTER, SWAP_CORRECTIONS
from erario.schema import INDEX_TAXES, MONEY_SUM, SHEET_DDL
from erario.session import name_key
from erario.sinks.appended import append_rows, read_rows
from erario.sinks.upsert import add_loads, read_amounts, read_current
from erario.sources.revenue import revenue_rejects, valid_month

TOTALS = f"state string, period date, icms {MONEY_SUM.simpleString()}, total {MONEY_SUM.simpleString()}, n_entities bigint, written_at timestamp, yr int"
INDEX = "entity_id bigint, quarter date, tax string, tax_order int, index_value double, base_quarter date, n_months int, written_at timestamp"


def sheet_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Revenue loads arriving as Parquet files under ``folder``."""
    reader = spark.readStream.schema(SHEET_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def state_month_totals(current: DataFrame) -> DataFrame:
    """Per state and month: strict sums of ICMS and total over current versions."""
    return current.groupBy("state", "period").agg(
        strict_sum("icms").cast(MONEY_SUM.simpleString()).alias("icms"),
        strict_sum("total").cast(MONEY_SUM.simpleString()).alias("total"),
        F.count(F.lit(1)).alias("n_entities"),
    )


class RevenueTables:
    """The folder of the tables that the revenue stream maintains."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self, entities: DataFrame, years: list[int] | None = None) -> DataFrame:
        """The latest load of every registered entity's months."""
        return read_current(self.spark, f"{self.root}/loads", entities, years)

    def amounts(self, entities: DataFrame, values: list[str], years: list[int] | None = None) -> DataFrame:
        """Some money columns of the latest loads."""
        return read_amounts(self.spark, f"{self.root}/loads", entities, values, years)


def days_late() -> Column:
    """Days from the close of a row's revenue month to the day it was loaded."""
    return F.datediff(F.to_date("loaded_at"), F.add_months(month_from_parts("yr", "mo"), 1))


def apply_batch(tables: RevenueTables, rows: DataFrame, entities: DataFrame, seq: int,
                totals: bool = False, index: bool = False, max_days_late: int | None = None, writer: str = "") -> None:
    """Apply batch ``seq`` of ``writer`` to the stored tables; applying it again changes nothing.

    With ``max_days_late``, valid-month loads that arrived later than that
    after their month closed are set aside in the late table and change
    nothing else.
    """
    origin = {"batch": F.lit(f"{name_key(writer)}-{seq}"), "written_at": F.current_timestamp()}
    accepted = rows
    if max_days_late is not None:
        late = F.coalesce(valid_month() & (days_late() > max_days_late), F.lit(False))
        aside = rows.filter(late).withColumn("days_late", days_late())
        append_rows(aside.withColumns(origin), f"{tables.root}/late_loads", "batch")
        accepted = rows.filter(~late)
    append_rows(revenue_rejects(accepted, entities).withColumns(origin), f"{tables.root}/rejects", "batch")
    # Repeats of a load are resolved on reading, so a batch needs no aggregation.
    add_loads(f"{tables.root}/loads", sheet_rows(accepted))
    if totals:
        refresh_totals(tables, entities, accepted)
    if index:
        refresh_index(tables, entities, accepted)


def refresh_totals(tables: RevenueTables, entities: DataFrame, rows: DataFrame) -> None:
    """Compute the state-month totals of every year that ``rows`` touch again."""
    years = [r.yr for r in rows.filter(valid_month()).select("yr").distinct().collect()]
    sums = state_month_totals(tables.amounts(entities, ["icms", "total"], years))
    sums = sums.withColumns({"written_at": F.current_timestamp(), "yr": F.year("period")})
    append_rows(sums, f"{tables.root}/state_month_totals", "yr")


def refresh_index(tables: RevenueTables, entities: DataFrame, rows: DataFrame) -> None:
    """Compute the quarterly index of every entity in ``rows`` again.

    An index depends on the entity's whole series, as its base is the first quarter.
    """
    touched = entities.join(rows.select("entity_id"), "entity_id", "left_semi")
    panel = apply_swap(tables.amounts(touched, INDEX_TAXES), SWAP_CORRECTIONS)
    result = analyses.nominal_index(panel, INDEX_AFTER).withColumn("written_at", F.current_timestamp())
    append_rows(result, f"{tables.root}/nominal_index")


def start_revenue_stream(
    stream: DataFrame,
    entities: DataFrame,
    tables: RevenueTables,
    checkpoint: str,
    totals: bool = False,
    index: bool = False,
    max_days_late: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream; ``available_now`` processes what has landed, then stops."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(tables, batch, entities, int(batch_id), totals=totals, index=index, max_days_late=max_days_late,
                    writer=checkpoint)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_index(tables: RevenueTables) -> DataFrame:
    stored = read_rows(tables.spark, f"{tables.root}/nominal_index", INDEX)
    key, values = ["entity_id", "quarter", "tax"], ["tax_order", "index_value", "base_quarter", "n_months"]
    return latest_rows(stored, key, values, "written_at").drop("written_at")


def read_totals(tables: RevenueTables) -> DataFrame:
    stored = read_rows(tables.spark, f"{tables.root}/state_month_totals", TOTALS)
    return latest_rows(stored, ["state", "period"], ["icms", "total", "n_entities"], "written_at").drop("written_at")


def _written_once(rows: DataFrame) -> DataFrame:
    """Rows set aside, without those of a batch that was written again later."""
    last = rows.groupBy("batch").agg(F.max("written_at").alias("written_at"))
    return rows.join(last, ["batch", "written_at"], "left_semi").drop("batch", "written_at")


def read_rejects(tables: RevenueTables) -> DataFrame:
    schema = f"{SHEET_DDL}, reason string, written_at timestamp, batch string"
    return _written_once(read_rows(tables.spark, f"{tables.root}/rejects", schema))


def read_late(tables: RevenueTables) -> DataFrame:
    schema = f"{SHEET_DDL}, days_late int, written_at timestamp, batch string"
    return _written_once(read_rows(tables.spark, f"{tables.root}/late_loads", schema))
