"""Quality-measure rates from the analytical measure rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def practice_measure_rates(measures: DataFrame) -> DataFrame:
    """Patients, eligible, met and excepted ones, and the rate, of each practice and measure.

    Excluded patients are not eligible; those with an exception leave the divisor
    unless they met the measure.  Patients without a practice form one group.
    """
    flag = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("denominator", "denominator_exclusion", "denominator_exception", "numerator", "numerator_exclusion")}
    eligible = flag["denominator"] & ~flag["denominator_exclusion"]
    met = eligible & flag["numerator"] & ~flag["numerator_exclusion"]
    sums = measures.groupBy("practice_id", "measure_id").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(met).alias("met"),
        F.count_if(eligible & ~met & flag["denominator_exception"]).alias("excepted"),
    )
    divisor = F.col("eligible") - F.col("excepted")
    return sums.withColumn("rate", F.when(divisor > 0, F.col("met") / divisor))
