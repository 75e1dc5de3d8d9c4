"""Ad hoc SQL queries against the data layers."""

from pyspark.sql import DataFrame, SparkSession

# All rows in a micro-batch share one ingestion timestamp, so the other columns break ties.
_NEWEST_FIRST = """
    ingested_at DESC NULLS LAST, `partition` NULLS LAST, `offset` NULLS LAST, id NULLS LAST, last_updated NULLS LAST,
    topic NULLS LAST, kafka_timestamp NULLS LAST, current_price NULLS LAST, name NULLS LAST, symbol NULLS LAST,
    origin_file NULLS LAST
"""

# The five most recently ingested bronze rows, as a quick check that a load succeeded.
LATEST_INGESTED = f"""
    SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS row_rank, * EXCEPT (processed_to_bronze)
    FROM (SELECT * FROM bronze ORDER BY {_NEWEST_FIRST} LIMIT 5)
"""

# Row counts and time coverage per asset in bronze and silver.
LAYER_COVERAGE_SQL = """
    WITH in_bronze AS (
        SELECT id, count(*) AS bronze_rows, max(ingested_at) AS last_ingested_at FROM bronze GROUP BY id
    ), in_silver AS (
        SELECT id, count(*) AS silver_rows, min(last_updated) AS first_tick, max(last_updated) AS last_tick
        FROM silver GROUP BY id
    )
    SELECT id, coalesce(bronze_rows, 0) AS bronze_rows, last_ingested_at,
           coalesce(silver_rows, 0) AS silver_rows, first_tick, last_tick
    FROM in_bronze FULL JOIN in_silver USING (id)
"""


def run_sql(spark: SparkSession, text: str, **layers: DataFrame) -> DataFrame:
    """Register each of ``layers`` as a temporary view under its keyword name and run the SQL query."""
    for view_name, df in layers.items():
        df.createOrReplaceTempView(view_name)
    return spark.sql(text)
