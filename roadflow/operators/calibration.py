"""The traffic factor fitted to measured speeds."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.traffic import hourly_flow
from roadflow.session import stage


def calibrated_factors(traffic: DataFrame) -> DataFrame:
    """``flow, records, fitted_speed_kmh, traffic_factor``: how speed falls with growing flow.

    The fitted speed never rises with the flow and has the least squared differences from the measured speeds.
    The factor compares it with the speed at the smallest flow. Records without a speed above 0 or a flow don't
    count; without any there are no rows.
    """
    speeds = traffic.select(hourly_flow().alias("flow"), F.col("avg_speed_kmh").alias("speed")).where(
        (F.col("speed") > 0) & F.col("flow").isNotNull())
    flows = stage(speeds.groupBy("flow").agg(F.count(F.lit(1)).alias("records"), F.avg("speed").alias("speed")), "flows")
    if flows.isEmpty():
        return flows.select("flow", "records", F.col("speed").alias("fitted_speed_kmh"), F.col("speed").alias("traffic_factor"))
    fit = IsotonicRegression(isotonic=False, featuresCol="flow", labelCol="speed", weightCol="records", predictionCol="fitted_speed_kmh")
    fitted = fit.fit(flows.withColumn("records", F.col("records").cast("double"))).transform(flows)
    free = fitted.agg(F.min_by("fitted_speed_kmh", "flow").alias("free"))
    return fitted.crossJoin(F.broadcast(free)).select("flow", "records", "fitted_speed_kmh",
                                                      (F.col("free") / F.col("fitted_speed_kmh")).alias("traffic_factor"))
