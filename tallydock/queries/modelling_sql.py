"""DuckDB SQL equivalents of the exact-result queries in :mod:`tallydock.queries.modelling`."""

from tallydock.queries.sql_terms import (
    CURRENT_CUSTOMERS,
    CURRENT_LOCATIONS,
    CUSTOMER_ROWS,
    QUOTES,
    date,
    id_value,
    usd_rate,
)
from tallydock.tables import SALES_COLUMNS

CLEAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, col0 AS raw_id, {id_value("col0")} AS clean_id,
           CASE WHEN col0 IS NULL THEN 'missing' WHEN clean_id IS NULL THEN 'invalid'
                WHEN contains(col0, '''') THEN 'unwrapped' ELSE 'plain' END AS outcome,
           col1, partition_0
    FROM {table} WHERE col0 IS DISTINCT FROM 'id'"""
    for table in ("customer_table", "country_table")
)

PARSED_DATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {column} AS date_text, {date(column)} AS parsed_date,
           CASE WHEN parsed_date IS NULL THEN NULL WHEN contains({column}, '/') THEN 'dd/MM/yyyy'
                ELSE 'yyyy-MM-dd' END AS date_format,
           count(*) AS row_count
    FROM {table} GROUP BY {column}"""
    for table, column in (
        ("salesdata", "sales_date"),
        ("fx_table", "rate_date"),
        ("costs", "instance_type"),
    )
)

LATEST_SALES = f"""
SELECT *, count(*) OVER sale AS deliveries FROM salesdata
WHERE sales_order_id IS NOT NULL AND serial IS NOT NULL
WINDOW sale AS (PARTITION BY sales_order_id, serial)
QUALIFY row_number() OVER (
    sale ORDER BY partition_0 DESC, {", ".join(f"{name} DESC NULLS LAST" for name in SALES_COLUMNS)}) = 1
UNION ALL
SELECT *, 1 FROM salesdata WHERE sales_order_id IS NULL OR serial IS NULL"""

CUSTOMER_DIMENSION = f"""
WITH {CURRENT_CUSTOMERS}
SELECT customer_id, customers.customer_name,
       min(partition_0) AS first_batch, max(partition_0) AS last_batch, count(*) AS source_rows
FROM customers JOIN customer_rows USING (customer_id) GROUP BY ALL"""

CUSTOMER_NAME_HISTORY = f"""
WITH {CUSTOMER_ROWS},
changes AS (
    SELECT * FROM (SELECT customer_id, partition_0, max(customer_name) AS customer_name FROM customer_rows GROUP BY ALL)
    WINDOW w AS (PARTITION BY customer_id ORDER BY partition_0)
    QUALIFY lag(partition_0) OVER w IS NULL OR lag(customer_name) OVER w IS DISTINCT FROM customer_name)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, customer_name, partition_0 AS valid_from,
       lead(partition_0) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY partition_0)"""

LOCATION_DIMENSION = f"""
WITH {CURRENT_LOCATIONS}
SELECT *, min(country_id) OVER (PARTITION BY city, country, sales_channel) AS same_as_id FROM locations"""

PRODUCT_DIMENSION = """
WITH votes AS (
    SELECT upper(trim(sku, ' ')) AS sku, category, subcategory, product_family, key_product, count(*) AS n
    FROM salesdata WHERE trim(sku, ' ') <> '' GROUP BY ALL)
SELECT * EXCLUDE (n), (sum(n) OVER w)::BIGINT AS sale_rows, n AS agreeing_rows, count(*) OVER w AS hierarchies
FROM votes WINDOW w AS (PARTITION BY sku)
QUALIFY row_number() OVER (
    w ORDER BY n DESC, category DESC NULLS LAST, subcategory DESC NULLS LAST,
               product_family DESC NULLS LAST, key_product DESC NULLS LAST) = 1"""

PRICED_SALES = f"""{QUOTES}, {CURRENT_LOCATIONS},
priced AS (
    SELECT *, quantity::DOUBLE * price_sold_per_device * {usd_rate("sold_currency", "sale_day")} AS revenue_usd,
           quantity::DOUBLE * cost_per_device * {usd_rate("cost_currency", "sale_day")} AS cost_usd
    FROM (SELECT *, {date("sales_date")} AS sale_day FROM salesdata) LEFT JOIN locations USING (country_id))"""

SALES_FACT = f"""
WITH {PRICED_SALES}, {CURRENT_CUSTOMERS}
SELECT sales_order_id, serial, sku, quantity, customer_id, country_id, partition_0, sale_day, customer_name,
       city, country, sales_channel, revenue_usd, cost_usd
FROM priced LEFT JOIN customers USING (customer_id)"""

_NORMALIZED_NAMES_CTE = f"""{CUSTOMER_ROWS},
names AS (
    SELECT DISTINCT customer_id, trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' ') AS name
    FROM customer_rows WHERE name <> '')"""

SIMILAR_NAMES = f"""
WITH {_NORMALIZED_NAMES_CTE},
bearers AS (SELECT name, min(customer_id) AS id FROM names GROUP BY ALL),
cuts AS (
    SELECT name, id, left(name, n) AS head, substr(name, n + 2) AS tail
    FROM (SELECT *, unnest(range(length(name))) AS n FROM bearers)),
pairs AS (
    SELECT x.name AS one, y.name AS other FROM cuts x JOIN cuts y USING (head, tail) WHERE x.name <> y.name
    UNION SELECT x.name, y.name FROM cuts x JOIN bearers y ON y.name = x.head || x.tail)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.id AS id_a, b.id AS id_b
FROM pairs JOIN bearers a ON a.name = least(one, other) JOIN bearers b ON b.name = greatest(one, other)"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {_NORMALIZED_NAMES_CTE},
links AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM names a JOIN names b USING (name)),
reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customer_rows
    UNION SELECT other, origin FROM reach JOIN links ON one = customer_id WHERE origin < other)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY customer_id"""
