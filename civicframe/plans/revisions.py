"""What candidates changed after first declaring it: filings column by column, and the value of assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import br_timestamp, decimal_comma
from civicframe.plans.snapshots import asset_version_rows
from civicframe.session import materialize
from civicframe.sources.tables import CANDIDATES, COPY_KEYS, read_assets, read_candidates

FILING = ["SQ_CANDIDATO", "NR_TURNO"]


def filing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every column that differs between a version of a filing and the one before it.

    Few filings have a second version, so the wide rows are shuffled for those
    alone. Rows without a readable stamp are ignored; NULL differs from any text.
    """
    filings = read_candidates(spark, folder)
    compared = [c for c in filings.columns if c not in COPY_KEYS[CANDIDATES]]
    stamped = filings.withColumn("changed_at", br_timestamp("DT_GERACAO", "HH_GERACAO")).where("changed_at IS NOT NULL")
    stamps = stamped.groupBy(*FILING).agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
    revised = materialize(stamps.where("first < last").select(*FILING), "revised_filings")
    versions = stamped.join(revised, FILING, "left_semi").dropDuplicates([*FILING, "changed_at"])

    order = Window.partitionBy(*FILING).orderBy("changed_at")
    now = F.struct(*compared)
    pairs = versions.select(*FILING, "changed_at", now.alias("now"), F.lag(now).over(order).alias("before")).where("before IS NOT NULL")
    columns = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value")) for c in compared]
    )
    changed = F.filter(columns, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select(F.col("SQ_CANDIDATO").alias("candidate_id"), F.col("NR_TURNO").alias("round"), "changed_at", F.inline(changed))


def wealth_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose latest value of some asset differs from the first, with both totals of those assets.

    One aggregation finds both ends of every asset, whatever the order of the
    rows. Of versions with the same stamp, the one with the smallest value text counts.
    """
    rows = asset_version_rows(read_assets(spark, folder)).withColumn("asset_value", decimal_comma("value_text"))
    stamp = F.unix_micros("updated_at")
    ends = rows.where("asset_value IS NOT NULL").groupBy("candidate_id", "asset_order").agg(
        F.min(F.struct(stamp, "value_text", "asset_value"))["asset_value"].alias("first"),
        F.min(F.struct(-stamp, "value_text", "asset_value"))["asset_value"].alias("latest"),
    )
    totals = ends.where("first != latest").groupBy("candidate_id").agg(
        F.count("*").alias("restated_assets"),
        F.sum("first").cast("decimal(28,2)").alias("first_total"),
        F.sum("latest").cast("decimal(28,2)").alias("latest_total"),
    )
    return totals.withColumn("change", (F.col("latest_total") - F.col("first_total")).cast("decimal(28,2)"))
