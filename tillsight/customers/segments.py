"""Customer segment summaries, snapshots, transitions and forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillsight.customers.rfm import rfm_scores
from tillsight.functions.dates import (
    date_sql,
    days_since,
    month_start,
    calendar_months_between,
)
from tillsight.functions.labels import THRESHOLD_SEGMENTS, threshold_segment
from tillsight.functions.numbers import money_or_zero, money_sum
from tillsight.storage import matching_paths, save


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Compute each segment's customer count, revenue, percentages of total and revenue rank."""
    return (
        segments.groupBy("segment").agg(
            F.count("*").alias("customers"), money_sum("monetary").alias("revenue")
        )
        # Unpartitioned windows are safe here: there is only one row per segment.
        .selectExpr(
            "segment",
            "customers",
            "100 * customers / sum(customers) OVER () AS customer_pct",
            "revenue",
            "100 * double(revenue) / double(sum(revenue) OVER ()) AS revenue_pct",
            "rank() OVER (ORDER BY revenue DESC) AS revenue_rank",
        )
    )


def compare_segmentations(raw_rfm: DataFrame, scores: DataFrame) -> DataFrame:
    """Count customers by threshold segment and score segment ('Unscored' if missing)."""
    threshold_segments = raw_rfm.select(
        "customer_id", threshold_segment().alias("threshold_segment")
    )
    share_expr = (
        "customers / sum(customers) OVER (PARTITION BY threshold_segment) AS share"
    )
    return (
        threshold_segments.join(
            scores.select("customer_id", "segment"), "customer_id", "left"
        )
        .groupBy(
            "threshold_segment",
            F.expr("coalesce(segment, 'Unscored') AS score_segment"),
        )
        .agg(F.count("*").alias("customers"))
        .selectExpr("*", share_expr)
    )


def point_in_time_rfm(lines: DataFrame, as_of_dates: tuple[date, ...]) -> DataFrame:
    """Compute each customer's RFM metrics as of each date, using only sales before that date."""
    cutoffs = {f"_{index}": date_sql(as_of) for index, as_of in enumerate(as_of_dates)}
    order_aggs, customer_aggs = [], []
    for suffix, as_of in cutoffs.items():
        order_aggs += [
            f"max(order_date) FILTER (WHERE order_date < {as_of}) AS latest{suffix}",
            f"sum(total_amount) FILTER (WHERE order_date < {as_of}) AS amount{suffix}",
        ]
        customer_aggs.append(
            f"struct({as_of} AS as_of, datediff({as_of}, max(latest{suffix})) AS recency,"
            f" count(latest{suffix}) AS frequency, sum(amount{suffix}) AS monetary)"
        )
    return (
        lines.groupBy("customer_id", "order_id")
        .agg(*map(F.expr, order_aggs))
        .groupBy("customer_id")
        .agg(F.expr(f"array({', '.join(customer_aggs)}) AS measures"))
        .selectExpr("customer_id", "inline(measures)")
        .filter("frequency > 0")
    )


def migration(rfm_snapshots: DataFrame, start_date: date) -> DataFrame:
    """Aggregate customer count and spend by score segment transition between two dates.

    `rfm_snapshots` is the output of `point_in_time_rfm` for `start_date` and one later date.
    """
    is_start = F.col("as_of") == start_date
    transitions = (
        rfm_scores(rfm_snapshots, by=["as_of"])
        .groupBy("customer_id")
        .agg(
            F.max(F.when(is_start, F.col("segment"))).alias("from_segment"),
            F.max(F.when(~is_start, F.col("segment"))).alias("to_segment"),
            F.sum(
                F.when(is_start, -F.col("monetary")).otherwise(F.col("monetary"))
            ).alias("spent"),
        )
    )
    return (
        transitions.fillna({"from_segment": "Not yet a customer"})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"), money_sum("spent").alias("quarter_revenue")
        )
    )


def monthly_snapshots(
    lines: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each known customer's threshold segment and cumulative spend at each month start.

    A snapshot includes only lines dated before it. Lines are aggregated into the first snapshot
    that includes them and then carried forward, which avoids reprocessing them for every snapshot.
    """
    if start_date.day != 1 or end_date.day != 1 or start_date > end_date:
        raise ValueError(
            "snapshots run from the first of a month to the first of a later one"
        )
    first_snapshot = F.greatest(
        F.add_months(month_start("order_date"), 1), F.lit(start_date)
    )
    eligible_lines = lines.filter(F.col("order_date") < end_date).withColumn(
        "since", first_snapshot
    )
    orders = eligible_lines.groupBy("customer_id", "order_id").agg(
        F.min("since").alias("since")
    )
    monthly_deltas = (
        eligible_lines.select("customer_id", "since", "order_date", "total_amount")
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("customer_id", "since")
        .agg(
            F.max("order_date").alias("latest"),
            F.count("order_id").alias("orders"),
            F.sum("total_amount").alias("amount"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    valid_until = F.coalesce(
        F.add_months(F.lead("since").over(customer_window), -1), F.lit(end_date)
    )
    return (
        monthly_deltas.select(
            "customer_id",
            "since",
            "latest",
            F.sum("orders").over(customer_window).alias("frequency"),
            money_or_zero(F.sum("amount").over(customer_window)).alias("monetary"),
            valid_until.alias("until"),
        )
        .withColumn(
            "months",
            F.explode(F.sequence(F.lit(0), calendar_months_between("until", "since"))),
        )
        .withColumn("snapshot_date", F.add_months("since", "months"))
        .withColumn("recency", days_since("latest", F.col("snapshot_date")))
        .select(
            "customer_id",
            threshold_segment().alias("segment"),
            "monetary",
            "snapshot_date",
        )
    )


def write_snapshots(
    snapshots: DataFrame, snapshot_dates: Sequence[date], path: str
) -> DataFrame:
    """Overwrite only the partitions for `snapshot_dates` and read them back."""
    spark = snapshots.sparkSession
    observation = Observation()
    (
        snapshots.hint("rebalance", "snapshot_date")
        .observe(observation, F.expr("string(min(snapshot_date)) AS first"))
        .write.partitionBy("snapshot_date")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )
    # Dynamic overwrite only replaces partitions that receive rows. Dates before the first sale
    # receive none, so clear their stale partitions explicitly.
    min_written_date = observation.get["first"]
    for snapshot_date in snapshot_dates:
        partition_path = f"{path}/snapshot_date={snapshot_date}"
        if (
            min_written_date is None or str(snapshot_date) < min_written_date
        ) and matching_paths(spark, partition_path):
            save(snapshots.drop("snapshot_date").limit(0), partition_path)
    stored_snapshots = spark.read.schema(snapshots.schema).parquet(path)
    return stored_snapshots.filter(
        F.col("snapshot_date").between(min(snapshot_dates), max(snapshot_dates))
    )


def segment_sizes(snapshots: DataFrame) -> DataFrame:
    """Aggregate customer count and cumulative spend per snapshot and segment."""
    return snapshots.groupBy("snapshot_date", "segment").agg(
        F.count("*").alias("customers"), money_sum("monetary").alias("monetary")
    )


def forecast_segment_sizes(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Forecast segment sizes from the last snapshot using a Markov chain of monthly transitions."""
    next_segment = F.lead("segment").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    # Safe to collect: five segments yield at most 30 rows. The next segment is null only in the
    # last snapshot, so those rows give the current segment sizes.
    counts = (
        snapshots.select("segment", next_segment.alias("following"))
        .groupBy(1, 2)
        .count()
    )
    transitions = {
        (segment, target): count for segment, target, count in counts.collect()
    }

    current_sizes = np.array(
        [transitions.get((segment, None), 0) for segment in THRESHOLD_SEGMENTS], float
    )
    count_matrix = np.array(
        [
            [transitions.get((start, end), 0) for end in THRESHOLD_SEGMENTS]
            for start in THRESHOLD_SEGMENTS
        ]
    )
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    rows = [
        {
            "months_ahead": months_ahead,
            "segment": segment,
            "expected_customers": expected_size,
        }
        for months_ahead in range(months + 1)
        for segment, expected_size in zip(
            THRESHOLD_SEGMENTS,
            current_sizes @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    ]
    forecast = snapshots.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    return forecast.withColumn("months_ahead", F.col("months_ahead").cast("int"))
