"""DuckDB SQL equivalents of the final results of :mod:`tallydock.queries.streams`."""

from tallydock.queries.loads_sql import RECORD_VALIDATION_RESULTS
from tallydock.queries.sql_terms import (
    CURRENT_CUSTOMERS,
    CURRENT_LOCATIONS,
    QUOTES,
    RECORDS,
    SALES_COLUMNS_SQL,
    column_type,
    date,
    all_fields_valid,
    has_header,
    id_value,
    integer,
    usd_rate,
)
from tallydock.tables import SALES

LOADED_FILES = f"""
WITH {RECORDS}
SELECT file_path, batch AS partition_0, CASE WHEN modified_at < TIMESTAMP '2026-03-30' THEN 1 ELSE 2 END AS run_no,
       count(*) AS loaded_rows
FROM records WHERE table_name = 'salesdata' AND is_regular AND {has_header(SALES)} AND {all_fields_valid(SALES)}
GROUP BY ALL"""

SCHEMA_REGISTRY = f"""
WITH {RECORDS},
positions AS (
    SELECT table_name, header, column_no, min(file_path) AS first_path, count(DISTINCT file_path) AS files,
           count(*) FILTER (is_regular) AS data_rows,
           {column_type("CASE WHEN is_regular THEN value END")} AS column_type
    FROM cells GROUP BY ALL)
SELECT table_name, first_path, list(coalesce(header[column_no], '') ORDER BY column_no) AS column_names,
       list(column_type ORDER BY column_no) AS column_types, files, data_rows
FROM positions GROUP BY ALL"""

HOURLY_INTAKE = f"""
SELECT received_at::DATE AS received_day, hour(received_at)::INTEGER AS received_hour,
       count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
       count(*) FILTER (reasons LIKE '%:type%') AS type_fault_rows,
       count(*) FILTER (reasons LIKE '%:width%') AS width_fault_rows
FROM sales_staging JOIN ({RECORD_VALIDATION_RESULTS}) USING (record_id) GROUP BY ALL"""

CURRENT_SALES = f"""
SELECT * EXCLUDE (received_at) FROM (
    SELECT {integer("s.sales_order_id")} AS sales_order_id, {integer("s.serial")} AS serial,
           record_id, status, sold_currency, {integer("s.price_sold_per_device")} AS price_sold_per_device,
           {integer("s.quantity")} AS quantity, received_at
    FROM sales_staging s)
WHERE sales_order_id IS NOT NULL AND serial IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sales_order_id, serial ORDER BY received_at DESC, record_id DESC) = 1"""

DISTINCT_RECORDS = f"SELECT DISTINCT {SALES_COLUMNS_SQL} FROM sales_staging"

DAILY_SALES = f"""
SELECT {date("sales_date")} AS sale_day, upper(trim(sold_currency, ' ')) AS currency, count(*) AS sale_rows,
       coalesce(sum({integer("quantity")}), 0)::BIGINT AS units,
       coalesce(sum({integer("quantity")}::HUGEINT * {integer("price_sold_per_device")}), 0)::DECIMAL(38, 0) AS amount
FROM sales_staging GROUP BY ALL"""

ENRICHED_SALES = f"""
WITH {QUOTES}, {CURRENT_CUSTOMERS}, {CURRENT_LOCATIONS},
typed AS (
    SELECT record_id, {id_value("s.customer_id")} AS customer_id, {id_value("s.country_id")} AS country_id,
           {integer("quantity")}::DOUBLE * {integer("price_sold_per_device")} AS amount,
           sold_currency, {date("sales_date")} AS sale_day
    FROM sales_staging s)
SELECT record_id, customer_id, customer_name, country_id, country,
       amount * {usd_rate("sold_currency", "sale_day")} AS revenue_usd
FROM typed LEFT JOIN customers USING (customer_id) LEFT JOIN locations USING (country_id)"""
