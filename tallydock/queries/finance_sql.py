"""DuckDB SQL equivalents of the exact-result queries in :mod:`tallydock.queries.finance`."""

from tallydock.queries.modelling_sql import PRICED_SALES
from tallydock.queries.sql_terms import CURRENT_CUSTOMERS, QUOTES, date, finite
from tallydock.tables import CURRENCY_PAIRS, INSTANCE_COSTS, PRODUCT_HIERARCHY

_INSTANCE_COLUMNS = [field.alias for field in INSTANCE_COSTS]

DAILY_RATES = f"""
WITH {QUOTES},
days AS (SELECT unnest(generate_series(min(rate_day), max(rate_day), INTERVAL 1 DAY))::DATE AS day FROM rate_rows),
latest AS (
    SELECT day, upper(pair[1:3]) AS one, upper(pair[4:6]) AS other,
           arg_max(rate, rate_day) AS rate, max(rate_day) AS quote_day
    FROM days JOIN quotes ON rate_day <= day GROUP BY ALL)
SELECT day AS rate_day, one AS from_currency, other AS to_currency, rate, quote_day FROM latest
UNION ALL SELECT day, other, one, 1 / rate, quote_day FROM latest"""

CROSS_RATE_CHECK = f"""
WITH {QUOTES}
SELECT q.rate_day, q.pair, q.rate AS quoted_rate, a.rate / b.rate AS implied_rate,
       abs(quoted_rate - implied_rate) > 0.01 * implied_rate AS suspect
FROM quotes q
JOIN quotes a ON a.rate_day = q.rate_day AND a.pair = q.pair[1:3] || 'usd'
JOIN quotes b ON b.rate_day = q.rate_day AND b.pair = q.pair[4:6] || 'usd'"""

CHAINED_RATES = f"""
WITH RECURSIVE {QUOTES},
conversions AS (
    SELECT rate_day, pair[1:3] AS one, pair[4:6] AS other, rate FROM quotes
    UNION ALL SELECT rate_day, pair[4:6], pair[1:3], 1 / rate FROM quotes),
wanted AS (SELECT DISTINCT rate_day, unnest({list(CURRENCY_PAIRS)}) AS pair FROM rate_rows),
chains(rate_day, pair, route, hops, rate, is_solved) AS (
    SELECT rate_day, pair, pair[1:3], 0, 1.0::DOUBLE, false FROM wanted
    UNION ALL
    SELECT c.rate_day, pair, route || '>' || other, hops + 1, c.rate * step.rate,
           bool_or(other = pair[4:6]) OVER (PARTITION BY c.rate_day, pair)
    FROM chains c JOIN conversions step ON step.rate_day = c.rate_day AND one = right(route, 3)
    WHERE NOT is_solved AND NOT contains(route, other))
SELECT rate_day, pair, route, hops, rate
FROM wanted LEFT JOIN (SELECT * FROM chains WHERE right(route, 3) = pair[4:6]) USING (rate_day, pair)
QUALIFY row_number() OVER (PARTITION BY rate_day, pair ORDER BY hops, route) = 1"""

MONTHLY_MARGIN = f"""
WITH {PRICED_SALES},
marked AS (SELECT *, revenue_usd IS NOT NULL AND cost_usd IS NOT NULL AS is_priced FROM priced)
SELECT *, revenue_usd - cost_usd AS margin_usd FROM (
    SELECT date_trunc('month', sale_day)::DATE AS sale_month, country, sales_channel,
           count(*) AS sale_rows, count(*) FILTER (is_priced) AS priced_rows,
           sum(revenue_usd) FILTER (is_priced) AS revenue_usd, sum(cost_usd) FILTER (is_priced) AS cost_usd
    FROM marked GROUP BY ALL)"""

PRODUCT_ROLLUP = f"WITH {PRICED_SALES}" + " UNION ALL ".join(f"""
    SELECT {depth} AS depth,
           {", ".join(f"IF({level < depth}, {name}, NULL) AS {name}" for level, name in enumerate(PRODUCT_HIERARCHY))},
           count(*) AS sale_rows, sum(quantity)::BIGINT AS units, count(DISTINCT sales_order_id) AS order_count,
           sum(revenue_usd) AS revenue_usd
    FROM priced GROUP BY 2, 3, 4, 5""" for depth in range(len(PRODUCT_HIERARCHY) + 1))

TOP_CUSTOMERS = f"""
WITH {PRICED_SALES}, {CURRENT_CUSTOMERS},
totals AS (
    SELECT country, customer_id, count(*) AS sale_rows, sum(revenue_usd) AS revenue_usd FROM priced
    WHERE country IS NOT NULL AND customer_id IS NOT NULL AND revenue_usd IS NOT NULL GROUP BY ALL)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY round(revenue_usd, 2) DESC, customer_id))::INTEGER AS place,
       customer_id, customer_name, sale_rows, revenue_usd
FROM totals LEFT JOIN customers USING (customer_id) QUALIFY place <= 10"""

COLUMN_TOTAL_CHECK = " UNION ALL ".join(f"""
    SELECT partition_0 AS account, '{name}' AS column_name,
           count(*) FILTER (NOT is_total) AS detail_rows, count(*) FILTER (is_total) AS total_rows,
           coalesce(sum({finite(name)}) FILTER (NOT is_total), 0) AS detail_sum,
           max({finite(name)}) FILTER (is_total) AS stated_total,
           CASE WHEN stated_total IS NULL THEN 'no_total' WHEN abs(stated_total - detail_sum) <= 0.005 THEN 'agrees'
                ELSE 'differs' END AS status
    FROM (SELECT *, instance_type IS NOT DISTINCT FROM 'Instance type total' AS is_total FROM costs)
    GROUP BY partition_0""" for name in (*_INSTANCE_COLUMNS, "total_costs"))

ROW_TOTAL_CHECK = f"""
SELECT partition_0 AS account, instance_type AS month_label, {finite("total_costs")} AS stated_total,
       {" + ".join(f"coalesce({finite(name)}, 0)" for name in _INSTANCE_COLUMNS)} AS computed_total,
       abs(stated_total - computed_total) <= 0.005 AS agrees
FROM costs WHERE instance_type IS DISTINCT FROM 'Instance type total'"""

MONTHLY_COSTS = f"""
WITH bills AS (
    SELECT DISTINCT *, date_trunc('month', {date("instance_type")})::DATE AS cost_month
    FROM costs WHERE cost_month IS NOT NULL),
sums AS (
    SELECT cost_month, cost_column, sum(amount) AS cost_usd, count(DISTINCT partition_0) AS accounts
    FROM (UNPIVOT bills ON {", ".join(_INSTANCE_COLUMNS)} INTO NAME cost_column VALUE amount)
    WHERE isfinite(amount) GROUP BY ALL)
SELECT s.*, s.cost_usd / nullif(sum(s.cost_usd) OVER (PARTITION BY s.cost_month), 0) AS month_share,
       p.cost_usd AS previous_cost_usd
FROM sums s LEFT JOIN sums p ON p.cost_column = s.cost_column AND p.cost_month + INTERVAL 1 MONTH = s.cost_month"""
