"""SQL fragments shared by the query definitions. Timestamps are timezone-naive and in UTC."""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

ARRIVAL_ORDER_ASC = 'kafka_timestamp, topic, "partition", "offset", position'
ARRIVAL_ORDER_DESC = (
    'kafka_timestamp DESC, topic DESC, "partition" DESC, "offset" DESC, position DESC'
)
HOUR_LABEL = "strftime(last_updated, '%Y-%m-%d %H')"
DATE_TIME_COLUMNS = "last_updated::DATE AS last_updated_date, strftime(last_updated, '%H:%M:%S') AS last_updated_time"
PRICE_CHANGE_COLUMNS = "last_price - open_price AS delta_abs, (last_price - open_price) / nullif(open_price, 0) * 100 AS delta_pct"
CHART_TITLE = "'Tendência: ' || upper(left(id, 1)) || lower(substr(id, 2))"


def instant(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}') THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ))
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}') THEN try_cast({text} AS TIMESTAMP) END"""


def typed_ticks_sql(ticks: str) -> str:
    return (
        f"(SELECT * REPLACE ({instant('last_updated')} AS last_updated) FROM {ticks})"
    )


def distinct_ticks(ticks: str) -> str:
    return f"""(
        SELECT * FROM {typed_ticks_sql(ticks)} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, last_updated ORDER BY kafka_timestamp, "partition", "offset", current_price, name, symbol
        ) = 1
    )"""


def change_by_arrival_sql(ticks: str) -> str:
    return f"""(
        SELECT id, last_updated::DATE AS day, first(current_price ORDER BY arrival) AS open_price,
               last(current_price ORDER BY arrival) AS last_price, {PRICE_CHANGE_COLUMNS},
               max(day) OVER (PARTITION BY id) > day AS set_back
        FROM (SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER_ASC}) AS arrival FROM {ticks})
        WHERE last_updated IS NOT NULL GROUP BY id, day
        QUALIFY max(arrival) = max(max(arrival)) OVER (PARTITION BY id)
    )"""


def _number(element: str, field: str, sql_type: str) -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    cast_expr = f"try_cast({element} ->> '{field}' AS {sql_type})"
    return f"""CASE WHEN json_type({element}, '{field}') IN ({allowed_types}) THEN {cast_expr} END AS "{field}" """


def _tick_fields_sql(element: str) -> str:
    return f"""{element} ->> 'id' AS id, {element} ->> 'symbol' AS symbol, {element} ->> 'name' AS name,
        {_number(element, "current_price", "DOUBLE")}, {element} ->> 'last_updated' AS last_updated"""


SILVER = "(SELECT id, name, symbol, current_price, timezone('UTC', last_updated) AS last_updated FROM tick_history)"
TIMESTAMPED_TICKS = f"(SELECT * FROM {SILVER} WHERE last_updated IS NOT NULL)"
PRICED_TICKS = f"(SELECT * FROM {TIMESTAMPED_TICKS} WHERE current_price IS NOT NULL)"
POSITIVE_PRICE_TICKS = f"(SELECT * FROM {TIMESTAMPED_TICKS} WHERE current_price > 0)"

# Messages with the payload parsed into `document` (null if not valid JSON) and `elements` (null if not a snapshot).
MESSAGES = """(
    SELECT *, CASE json_type(document)
        WHEN 'OBJECT' THEN [document]
        WHEN 'ARRAY' THEN CASE
            WHEN list_has_all(['OBJECT', 'NULL'], json_type(document, '$[*]')) THEN json_extract(document, '$[*]') END
        END AS elements
    FROM (
        SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS kafka_timestamp, value,
               try_cast(try(decode(value)) AS JSON) AS document
        FROM topic_messages
    )
)"""

_ELEMENTS = f"""(
    SELECT *, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS position FROM {MESSAGES}
)"""
_DECODED_COLUMNS = f"""topic, "partition", "offset", position, kafka_timestamp, {_tick_fields_sql("element")}"""
DECODED_TICKS = f"(SELECT {_DECODED_COLUMNS} FROM {_ELEMENTS})"
MARKET_CAP_TICKS = f"(SELECT {_DECODED_COLUMNS}, {_number('element', 'market_cap', 'DOUBLE')} FROM {_ELEMENTS})"
VALID_TICKS = f"(SELECT * FROM {typed_ticks_sql(DECODED_TICKS)} WHERE id IS NOT NULL AND last_updated IS NOT NULL)"

# LINES parses each landed line into `record` (null if not a JSON object). RAW extracts fields from non-null records.
LINES = """(
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN try_cast(line AS JSON) END AS record
    FROM landed_lines
)"""
RAW = f"""(
    SELECT record ->> 'topic' AS topic,
           {_number("record", "partition", "BIGINT")}, {_number("record", "offset", "BIGINT")},
           record ->> 'kafka_timestamp' AS kafka_timestamp, record ->> 'ingested_at' AS ingested_at,
           {_tick_fields_sql("record")}, file_name AS origin_file
    FROM {LINES} WHERE record IS NOT NULL
)"""
COMMITTED_RAW = f"(SELECT * FROM {RAW} WHERE origin_file IN (SELECT file_name FROM landing_commits))"
