"""Consumer lag of the landing job, reconstructed from the Kafka and ingestion timestamps in bronze."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, posexplode, unix_micros, when

from tickloom.functions.expressions import floor_div
from tickloom.functions.times import HOUR, hour_label
from tickloom.operators.layers import with_parsed_timestamp
from tickloom.schemas import MESSAGE_KEY


def compute_hourly_backlog(bronze: DataFrame) -> DataFrame:
    """Compute produced and landed message counts, and the peak and ending backlog, per Kafka partition and hour.

    A message is in the backlog from its earliest Kafka timestamp to its earliest ingestion time, or never if the
    ingestion time comes first. The backlog is a running sum, computed within each hour and then across hours so that
    no task processes an entire Kafka partition.
    """
    time_columns = ["kafka_timestamp", "ingested_at"]
    parsed_rows = with_parsed_timestamp(
        with_parsed_timestamp(
            bronze.select(*MESSAGE_KEY, *time_columns), time_columns[0]
        ),
        time_columns[1],
    ).dropna()
    produced_at, ingested_at = (unix_micros(F.min(column)) for column in time_columns)
    messages = parsed_rows.groupBy(*MESSAGE_KEY).agg(
        array(produced_at, greatest(produced_at, ingested_at)).alias("moments")
    )
    events = messages.select(
        "topic", "partition", posexplode("moments").alias("landed", "time")
    )

    partition_key = ["topic", "partition"]
    backlog_delta = 1 - 2 * col("landed")
    hour_window = Window.partitionBy(*partition_key, "hour").orderBy("time")
    running_totals = events.withColumn("hour", floor_div("time", HOUR)).withColumn(
        "gain", F.sum(backlog_delta).over(hour_window)
    )
    # The carried-over backlog counts toward the peak, unless an event falls exactly on the start of the hour.
    initial_gain = when(F.min("time") > col("hour") * HOUR, 0)
    hourly_stats = running_totals.groupBy(*partition_key, "hour").agg(
        F.sum(1 - col("landed")).alias("produced"),
        F.sum("landed").alias("landed"),
        greatest(F.max("gain"), initial_gain).alias("peak_gain"),
    )
    net_change = col("produced") - col("landed")
    end_backlog = F.sum(net_change).over(
        Window.partitionBy(*partition_key).orderBy("hour")
    )
    return hourly_stats.select(
        *partition_key,
        hour_label("hour").alias("date_hour_ref"),
        "produced",
        "landed",
        (end_backlog - net_change + col("peak_gain")).alias("peak_backlog"),
        end_backlog.alias("end_backlog"),
    )
