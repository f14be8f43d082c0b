"""Returned items matched to the sales they undo, oldest sale first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.contracts import TRANSACTIONS
from martwright.plans import snapshots as snap

GROUP = ["cstmr_id", "trn_prd_id"]


def match_returns(tx: DataFrame) -> DataFrame:
    """For each return line the sale lines it undoes, with the units and the days since the sale.

    A customer's units of a product form a queue: sales add to its end, returns take
    from its front, and what a return finds no unit for stays without a sale.  All
    units ever sold, and all returns that found one, are numbered in order; equal
    numbers belong together.  So matching is two running totals and one merge of
    ranges, without pairing lines.  Lines without a customer, product or sale time match
    nothing; those without an invoice line or quantity are left out.
    """
    kind = F.lower(F.trim("trn_type"))
    lines = (tx.where(F.col("trn_invc_id").isNotNull() & F.col("trn_line").isNotNull() & kind.isin("sale", "return"))
             .select("trn_invc_id", "trn_line", *GROUP, "trn_date", (kind == "return").alias("back"), F.abs(F.col("trn_qty").cast("bigint")).alias("units"))
             .where("units > 0"))
    known = F.col("cstmr_id").isNotNull() & F.col("trn_prd_id").isNotNull() & F.col("trn_date").isNotNull()
    order = Window.partitionBy(*GROUP).orderBy("trn_date", "back", "trn_invc_id", "trn_line")
    so_far, earlier = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    back = F.when(F.col("back"), F.col("units")).otherwise(0)
    counted = (lines.where(known).withColumn("sold", F.sum(F.col("units") - back).over(so_far)).withColumn("returned", F.sum(back).over(so_far))
               .withColumn("lacking", F.greatest(F.lit(0), F.max(F.col("returned") - F.col("sold")).over(so_far)))
               .withColumn("lacked", F.greatest(F.lit(0), F.max(F.col("returned") - F.col("sold")).over(earlier))))
    end = F.when(F.col("back"), F.col("returned") - F.col("lacking")).otherwise(F.col("sold"))
    found = F.when(F.col("back"), F.col("units") - F.col("lacking") + F.col("lacked")).otherwise(F.col("units"))
    ranges = counted.withColumn("end", end).withColumn("found", found)

    line = F.struct("end", "trn_invc_id", "trn_line", "trn_date")
    starts = (ranges.where("found > 0").groupBy(*GROUP, (F.col("end") - F.col("found")).alias("start"))
              .agg(F.max(F.when(~F.col("back"), line)).alias("sale"), F.max(F.when(F.col("back"), line)).alias("return")))
    place = Window.partitionBy(*GROUP).orderBy("start")
    upto = place.rowsBetween(Window.unboundedPreceding, 0)
    pieces = (starts.withColumn("next", F.lead("start").over(place)).withColumn("sale", F.last("sale", ignorenulls=True).over(upto))
              .withColumn("return", F.last("return", ignorenulls=True).over(upto))
              .withColumn("units", F.least("next", "sale.end", "return.end") - F.col("start")).where("return is not null and units > 0"))
    matched = pieces.select(
        F.col("return.trn_invc_id").alias("return_invc_id"), F.col("return.trn_line").alias("return_line"), F.col("sale.trn_invc_id").alias("sale_invc_id"),
        F.col("sale.trn_line").alias("sale_line"), *GROUP, "units", F.datediff("return.trn_date", "sale.trn_date").alias("days_between"))
    alone = ranges.where("back").select("trn_invc_id", "trn_line", *GROUP, (F.col("units") - F.col("found")).alias("units")).where("units > 0")
    alone = alone.unionByName(lines.where(F.col("back") & ~known).select(*alone.columns))
    return matched.unionByName(alone.select(F.col("trn_invc_id").alias("return_invc_id"), F.col("trn_line").alias("return_line"), *GROUP, "units"),
                               allowMissingColumns=True)


def matched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned item of the current transaction lines with the sale it undoes."""
    return match_returns(snap.snapshot_of(spark, tables_dir, TRANSACTIONS, ("trn_invc_id", "trn_line", *GROUP, "trn_date", "trn_qty", "trn_type")))
