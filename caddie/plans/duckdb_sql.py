"""Plain SQL statements of the published analyses, for DuckDB over the raw tables.

Each constant is one self-contained statement over the tables registered as
views under their own names (``purchase_lines``, ``vat_rates``,
``quality_rules``).  They restate what every query returns in the most direct
SQL, without any of the distributed strategies of the Spark code (pairs by a
self-join on product ids, global window numbering, scalar subqueries), so
the tests can compare the two.  Parameters are the defaults of
:mod:`caddie.plans.queries`.

Rates use the same exact half-up rounding on hundredths as
:mod:`caddie.functions.ratios`; sums are cast to the Spark result types.
"""

from __future__ import annotations

from caddie.operators.conforming import SIZE_LIMITS
from caddie.schema import RAW_NAMES, TEXT_LIMITS

ANCHOR = "Baguette tradition 250 g"
TOWN = "fauzé"


def _pct(a: str, b: str) -> str:
    """Exact ``round_half_up(100 * a / b, 2)`` for non-negative integers; NULL when b is 0."""
    return f"CAST(((20000 * ({a}) + ({b})) // nullif(2 * ({b}), 0)) * 0.01 AS DECIMAL(18,2))"


def _lift(conf: str, supp: str) -> str:
    c, s = f"CAST(({conf}) * 100 AS BIGINT)", f"CAST(({supp}) * 100 AS BIGINT)"
    return f"CAST(((200 * {c} + {s}) // nullif(2 * {s}, 0)) * 0.01 AS DECIMAL(18,2))"


def _signed_pct(a: str, b: str) -> str:
    """Half away from zero on hundredths, for signed values with at most 2 decimals."""
    ua, ub = f"CAST(({a}) * 100 AS HUGEINT)", f"CAST(({b}) * 100 AS HUGEINT)"
    mag = f"((20000 * abs({ua}) + abs({ub})) // nullif(2 * abs({ub}), 0))"
    return f"CAST(CASE WHEN sign({ua}) * sign({ub}) < 0 THEN -{mag} ELSE {mag} END * 0.01 AS DECIMAL(18,2))"


STAGED_SALES = """
stg AS (
    SELECT CAST(order_number AS VARCHAR) || '_' || strftime(order_date, '%Y-%m-%d') || '_' || product_label
               AS sales_id, *
    FROM purchase_lines
)"""

STAR = (
    "WITH"
    + STAGED_SALES
    + """,
dim_order AS (
    SELECT CAST(row_number() OVER (ORDER BY order_number ASC NULLS LAST) AS BIGINT) AS order_id, order_number
    FROM (SELECT DISTINCT order_number FROM stg)
),
dim_store AS (
    SELECT CAST(row_number() OVER (ORDER BY store_name ASC NULLS LAST, store_address ASC NULLS LAST,
               store_postcode ASC NULLS LAST, store_town ASC NULLS LAST) AS BIGINT) AS store_id, *
    FROM (SELECT DISTINCT store_name, store_address, store_postcode, store_town FROM stg)
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_label ASC NULLS LAST, product_brand ASC NULLS LAST,
               vat_code ASC NULLS LAST, department ASC NULLS LAST) AS BIGINT) AS product_id, *
    FROM (SELECT DISTINCT product_label, product_brand, vat_code, department FROM stg)
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_last_name ASC NULLS LAST, customer_first_name ASC NULLS LAST,
               customer_status ASC NULLS LAST, customer_birth_date ASC NULLS LAST, customer_address ASC NULLS LAST,
               customer_postcode ASC NULLS LAST, customer_town ASC NULLS LAST, customer_country ASC NULLS LAST,
               customer_phone ASC NULLS LAST, customer_email ASC NULLS LAST) AS BIGINT) AS customer_id, *
    FROM (SELECT DISTINCT customer_last_name, customer_first_name, customer_status, customer_birth_date,
                 customer_address, customer_postcode, customer_town, customer_country, customer_phone,
                 customer_email FROM stg)
),
dim_date AS (
    SELECT d AS date, CAST(dayofweek(d) AS BIGINT) AS weekday, CAST(month(d) AS BIGINT) AS month,
           CAST(quarter(d) AS BIGINT) AS quarter, CAST(year(d) AS BIGINT) AS year
    FROM (SELECT order_date AS d FROM stg UNION SELECT delivery_date FROM stg)
),
keyed_sales AS (
    SELECT o.order_id, s.order_date, s.delivery_date, st.store_id, c.customer_id, p.product_id, p.vat_code,
           s.quantity_ordered, s.quantity_delivered, s.unit_price_net, s.amount_net
    FROM stg s
    LEFT JOIN dim_order o ON s.order_number = o.order_number
    LEFT JOIN dim_store st ON s.store_name = st.store_name
    LEFT JOIN dim_customer c ON s.customer_email = c.customer_email
    LEFT JOIN dim_product p ON s.product_label = p.product_label AND s.product_brand = p.product_brand
),
fact_sales AS (
    SELECT k.order_id, k.order_date, k.delivery_date, k.store_id, k.customer_id, k.product_id,
           k.quantity_ordered, k.quantity_delivered, k.unit_price_net,
           CAST(CASE WHEN v.rate IS NULL THEN k.unit_price_net
                     ELSE round(k.unit_price_net * (1 + v.rate), 2) END AS DECIMAL(14,2)) AS unit_price_gross,
           k.amount_net,
           CAST(CASE WHEN v.rate IS NULL THEN k.amount_net
                     ELSE round(k.amount_net * (1 + v.rate), 2) END AS DECIMAL(14,2)) AS amount_gross
    FROM keyed_sales k LEFT JOIN vat_rates v ON k.vat_code = v.vat_code
),
fl AS (
    SELECT f.*, p.product_label, p.department, p.vat_code, s.store_name, d.month, d.year, d.weekday
    FROM fact_sales f
    LEFT JOIN dim_product p ON f.product_id = p.product_id
    LEFT JOIN dim_store s ON f.store_id = s.store_id
    LEFT JOIN dim_date d ON f.delivery_date = d.date
),
n_orders AS (SELECT count(DISTINCT order_id) AS n FROM fact_sales),
support AS (
    SELECT product_label, count(DISTINCT order_id) AS orders,
           """
    + _pct("count(DISTINCT order_id)", "(SELECT n FROM n_orders)")
    + """ AS support
    FROM fl GROUP BY product_label
),
anchor_orders AS (
    SELECT DISTINCT order_id FROM fl WHERE product_label = '"""
    + ANCHOR.replace("'", "''")
    + """' AND order_id IS NOT NULL
),
anchor_rules AS (
    SELECT product_label, count(DISTINCT order_id) AS cooccurrences, count(*) AS lines,
           (SELECT count(*) FROM anchor_orders) AS anchor_orders
    FROM fl
    WHERE order_id IN (SELECT order_id FROM anchor_orders)
      AND product_label IS NOT NULL AND product_label <> '"""
    + ANCHOR.replace("'", "''")
    + """'
    GROUP BY product_label
),
order_products AS (
    SELECT DISTINCT order_id, product_id, product_label FROM fl
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT a.product_label AS label_x, b.product_label AS label_y,
           '(' || a.product_label || ', ' || b.product_label || ')' AS pair,
           count(DISTINCT a.order_id) AS cooccurrences
    FROM order_products a JOIN order_products b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),
scored_pairs AS (
    SELECT p.*, x.orders AS orders_x, y.support AS support_y,
           """
    + _pct("p.cooccurrences", "x.orders")
    + """ AS confidence
    FROM pairs p
    LEFT JOIN support x ON p.label_x IS NOT DISTINCT FROM x.product_label
    LEFT JOIN support y ON p.label_y IS NOT DISTINCT FROM y.product_label
)
"""
)

# ---------------------------------------------------------------- star tables

STAGE_SALES = "WITH" + STAGED_SALES + " SELECT * FROM stg"
DIM_ORDER = STAR + "SELECT * FROM dim_order"
DIM_STORE = STAR + "SELECT * FROM dim_store"
DIM_PRODUCT = STAR + "SELECT * FROM dim_product"
DIM_CUSTOMER = STAR + "SELECT * FROM dim_customer"
DIM_DATE = STAR + "SELECT * FROM dim_date"
KEYED_SALES = STAR + "SELECT * FROM keyed_sales"
FACT_SALES = STAR + "SELECT * FROM fact_sales"
BUILD_STAR_SCHEMA = STAR + """
SELECT 'stg_sales' AS table_name, count(*) AS row_count FROM stg
UNION ALL SELECT 'dim_order', count(*) FROM dim_order
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

# ---------------------------------------------------------------- revenue

_REV = "CAST(sum(amount_gross) AS DECIMAL(24,2)) AS revenue"

REVENUE_TOTAL = STAR + f"SELECT {_REV} FROM fact_sales"
REVENUE_BY_STORE = STAR + f"SELECT store_name, {_REV} FROM fl GROUP BY store_name"
REVENUE_BY_DEPARTMENT = STAR + f"SELECT department, {_REV} FROM fl GROUP BY department"
REVENUE_BY_MONTH = STAR + f"SELECT month, {_REV} FROM fl GROUP BY month"
REVENUE_BY_YEAR_MONTH = STAR + f"SELECT year, month, {_REV} FROM fl GROUP BY year, month"
REVENUE_BY_STORE_DEPARTMENT = STAR + f"SELECT store_name, department, {_REV} FROM fl GROUP BY ALL"
REVENUE_BY_PRODUCT = STAR + f"SELECT product_label, {_REV} FROM fl GROUP BY product_label HAVING sum(amount_gross) <> 0"
REVENUE_BY_RESIDENT = STAR + f"""
SELECT f.customer_id, c.customer_last_name || ' ' || c.customer_first_name AS customer_name, {_REV}
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE upper(c.customer_town) = upper('{TOWN}')
GROUP BY ALL
"""
REVENUE_BY_CUSTOMER_STATUS = STAR + f"""
SELECT c.customer_status, {_REV}, count(DISTINCT c.customer_email) AS customers
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_status
"""
REVENUE_CUBE = STAR + f"SELECT month, store_name, department, {_REV} FROM fl GROUP BY CUBE (month, store_name, department)"
REVENUE_CUBE_DICE = STAR + f"""
SELECT month, store_name, department, {_REV} FROM fl
WHERE upper(store_name) IN ('AU PANIER DU DARJOL', 'MARCHÉ DE BACHA') AND month IN (4, 6)
  AND lower(department) IN ('boulangerie', 'cave')
GROUP BY CUBE (month, store_name, department)
"""
REVENUE_ROLLUP = STAR + f"SELECT department, product_label, {_REV} FROM fl GROUP BY ROLLUP (department, product_label)"
PRODUCT_RANK = STAR + f"""
SELECT product_label, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT product_label, {_REV} FROM fl GROUP BY product_label HAVING sum(amount_gross) <> 0)
"""
PRODUCT_CENTILE = STAR + f"""
SELECT product_label, revenue,
       CAST(ntile(100) OVER (ORDER BY revenue DESC NULLS LAST, product_label ASC NULLS LAST) AS INTEGER) AS centile
FROM (SELECT product_label, {_REV} FROM fl GROUP BY product_label)
"""
TOP_PRODUCTS_PER_DEPARTMENT = STAR + f"""
SELECT * FROM (
    SELECT department, product_label, revenue,
           CAST(rank() OVER (PARTITION BY department ORDER BY revenue DESC) AS INTEGER) AS dept_rank
    FROM (SELECT department, product_label, {_REV} FROM fl GROUP BY ALL HAVING sum(amount_gross) <> 0)
) WHERE dept_rank <= 5
"""
STORE_DEPARTMENT_SHARE = STAR + f"""
SELECT sd.store_name, sd.department, sd.revenue, s.revenue AS store_revenue,
       {_signed_pct("sd.revenue", "s.revenue")} AS share
FROM (SELECT store_name, department, {_REV} FROM fl GROUP BY ALL) sd
JOIN (SELECT store_name, {_REV} FROM fl GROUP BY ALL) s ON sd.store_name IS NOT DISTINCT FROM s.store_name
"""
REVENUE_BY_WEEKDAY = STAR + f"SELECT weekday, {_REV}, count(DISTINCT order_id) AS orders FROM fl GROUP BY weekday"
VAT_BY_CODE = STAR + """
SELECT vat_code, count(*) AS lines, CAST(sum(amount_net) AS DECIMAL(22,2)) AS net,
       CAST(sum(amount_gross) AS DECIMAL(24,2)) AS gross,
       CAST(sum(amount_gross) - sum(amount_net) AS DECIMAL(25,2)) AS vat
FROM fl GROUP BY vat_code
"""

# ---------------------------------------------------------------- baskets

BASKET_SIZE = STAR + """
SELECT o.order_number, count(DISTINCT f.product_id) AS product_count
FROM fact_sales f LEFT JOIN dim_order o ON f.order_id = o.order_id GROUP BY o.order_number
"""
BASKET_SIZE_AVG = STAR + """
SELECT avg(product_count) AS avg_product_count FROM (
    SELECT o.order_number, count(DISTINCT f.product_id) AS product_count
    FROM fact_sales f LEFT JOIN dim_order o ON f.order_id = o.order_id GROUP BY o.order_number)
"""
_BY_MONTH = """
    SELECT o.order_number, d.month, count(DISTINCT f.product_id) AS product_count
    FROM fact_sales f LEFT JOIN dim_order o ON f.order_id = o.order_id
    LEFT JOIN dim_date d ON f.delivery_date = d.date
    GROUP BY o.order_number, d.month
"""
BASKET_SIZE_BY_MONTH = STAR + _BY_MONTH
BASKET_SIZE_AVG_BY_MONTH = STAR + f"""
SELECT month, CAST((2 * sum(product_count) + count(*)) // (2 * count(*)) AS DOUBLE) AS avg_product_count
FROM ({_BY_MONTH}) GROUP BY month
"""
PRODUCT_SUPPORT = STAR + "SELECT * FROM support"
ANCHOR_COOCCURRENCE = STAR + "SELECT product_label, cooccurrences FROM anchor_rules"
ANCHOR_SUPPORT = STAR + f"""
SELECT * FROM (
    SELECT product_label, cooccurrences, {_pct("cooccurrences", "(SELECT n FROM n_orders)")} AS support
    FROM anchor_rules) WHERE support > 20
"""
ANCHOR_CONFIDENCE = STAR + f"""
SELECT * FROM (
    SELECT product_label, cooccurrences, {_pct("lines", "anchor_orders")} AS confidence FROM anchor_rules
) WHERE confidence > 50
"""
ANCHOR_CONFIDENCE_BY_ORDERS = STAR + f"""
SELECT * FROM (
    SELECT product_label, cooccurrences, {_pct("cooccurrences", "anchor_orders")} AS confidence FROM anchor_rules
) WHERE confidence > 50
"""
ANCHOR_LIFT = STAR + f"""
SELECT * FROM (
    SELECT product_label, lines, support, confidence, {_lift("confidence", "support")} AS lift
    FROM (SELECT r.product_label, r.lines, s.support, {_pct("r.lines", "r.anchor_orders")} AS confidence
          FROM anchor_rules r JOIN support s ON r.product_label = s.product_label)
) WHERE support > 20 AND confidence > 50 AND lift > 1
"""
ANCHOR_LIFT_ALL_LABELS = STAR + f"""
, ol AS (
    SELECT order_id, product_label, count(*) AS lines FROM fl
    WHERE order_id IS NOT NULL AND product_label IS NOT NULL GROUP BY ALL
),
na AS (SELECT product_label, count(*) AS n FROM ol GROUP BY ALL),
rules AS (
    SELECT a.product_label AS anchor, b.product_label, sum(b.lines) AS lines
    FROM ol a JOIN ol b ON a.order_id = b.order_id AND a.product_label <> b.product_label GROUP BY ALL
)
SELECT * FROM (
    SELECT anchor, product_label, lines, support, confidence, {_lift("confidence", "support")} AS lift
    FROM (SELECT r.anchor, r.product_label, CAST(r.lines AS BIGINT) AS lines, s.support,
                 {_pct("r.lines", "na.n")} AS confidence
          FROM rules r JOIN na ON r.anchor = na.product_label JOIN support s ON r.product_label = s.product_label)
) WHERE support > 20 AND confidence > 50 AND lift > 1
"""
TOP_PAIRS = STAR + """
SELECT label_x, label_y, pair, cooccurrences FROM pairs
ORDER BY cooccurrences DESC, label_x ASC NULLS LAST, label_y ASC NULLS LAST LIMIT 10
"""
PAIR_SUPPORT = STAR + f"""
SELECT * FROM (
    SELECT label_x, label_y, pair, cooccurrences, {_pct("cooccurrences", "(SELECT n FROM n_orders)")} AS support
    FROM pairs) WHERE support > 20
"""
PAIR_CONFIDENCE = STAR + """
SELECT label_x, label_y, pair, cooccurrences, orders_x, confidence FROM scored_pairs WHERE confidence > 80
"""
PAIR_LIFT = STAR + f"""
SELECT * FROM (
    SELECT label_x, label_y, pair, cooccurrences, orders_x, confidence, support_y,
           {_lift("confidence", "support_y")} AS lift
    FROM scored_pairs) WHERE support_y > 20 AND confidence > 80 AND lift > 1
"""
PAIR_RULES_BOTH_DIRECTIONS = STAR + f"""
, rules AS (
    SELECT label_x AS antecedent, label_y AS consequent, cooccurrences FROM pairs
    WHERE label_x IS DISTINCT FROM label_y
    UNION ALL
    SELECT label_y, label_x, cooccurrences FROM pairs WHERE label_x IS DISTINCT FROM label_y
)
SELECT * FROM (
    SELECT antecedent, consequent, cooccurrences, confidence, support_consequent,
           {_lift("confidence", "support_consequent")} AS lift
    FROM (SELECT r.antecedent, r.consequent, r.cooccurrences, {_pct("r.cooccurrences", "a.orders")} AS confidence,
                 c.support AS support_consequent
          FROM rules r
          LEFT JOIN support a ON r.antecedent IS NOT DISTINCT FROM a.product_label
          LEFT JOIN support c ON r.consequent IS NOT DISTINCT FROM c.product_label)
) WHERE support_consequent > 20 AND confidence > 80 AND lift > 1
"""

# ---------------------------------------------------------------- staging profile and checks

SALES_PROFILE = (
    "WITH"
    + STAGED_SALES
    + """
SELECT count(DISTINCT store_name) AS stores, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_email) AS customers,
       (SELECT count(*) FROM (SELECT DISTINCT product_label, product_brand FROM stg
                              WHERE product_label IS NOT NULL AND product_brand IS NOT NULL)) AS products,
       (SELECT count(*) FROM (SELECT order_date FROM stg UNION SELECT delivery_date FROM stg)) AS days,
       count(order_number) AS lines
FROM stg
"""
)
DUPLICATE_SALES_IDS = (
    "WITH" + STAGED_SALES + """
SELECT sales_id, count(*) AS occurrences FROM stg WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING count(*) > 1
"""
)
NULL_SALES_KEYS = (
    "WITH" + STAGED_SALES + """
SELECT sales_id, order_number, order_date, product_label, load_timestamp FROM stg
WHERE order_number IS NULL OR sales_id IS NULL
"""
)
NEGATIVE_AMOUNTS = (
    "WITH" + STAGED_SALES + """
SELECT sales_id, order_number, product_label, quantity_delivered, amount_net, load_timestamp FROM stg
WHERE amount_net < 0
"""
)
ORPHAN_SALE_KEYS = STAR + """
SELECT 'order_id' AS column_name, order_id AS missing_id, count(*) AS lines FROM keyed_sales
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM dim_order) GROUP BY ALL
UNION ALL
SELECT 'store_id', store_id, count(*) FROM keyed_sales
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store) GROUP BY ALL
UNION ALL
SELECT 'customer_id', customer_id, count(*) FROM keyed_sales
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY ALL
UNION ALL
SELECT 'product_id', product_id, count(*) FROM keyed_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY ALL
"""
NATURAL_KEY_CONFLICTS = STAR + """
SELECT 'order' AS dimension, CAST(order_number AS VARCHAR) AS key_value, CAST(NULL AS VARCHAR) AS key_brand,
       count(*) AS versions
FROM dim_order WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL
SELECT 'store', store_name, NULL, count(*) FROM dim_store WHERE store_name IS NOT NULL
GROUP BY store_name HAVING count(*) > 1
UNION ALL
SELECT 'customer', customer_email, NULL, count(*) FROM dim_customer WHERE customer_email IS NOT NULL
GROUP BY customer_email HAVING count(*) > 1
UNION ALL
SELECT 'product', product_label, product_brand, count(*) FROM dim_product
WHERE product_label IS NOT NULL AND product_brand IS NOT NULL
GROUP BY product_label, product_brand HAVING count(*) > 1
"""
QUALITY_CHECK_SUITE = STAR + """
, checks AS (
    SELECT 'stg_sales' AS t, 'sales_id' AS c, 'not_null' AS k, count(*) FILTER (WHERE sales_id IS NULL) AS n FROM stg
    UNION ALL SELECT 'stg_sales', 'sales_id', 'unique',
        (SELECT count(*) FROM (SELECT sales_id FROM stg WHERE sales_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_sales', 'order_number', 'not_null', count(*) FILTER (WHERE order_number IS NULL) FROM stg
    UNION ALL SELECT 'stg_sales', 'amount_net', 'between', count(*) FILTER (WHERE amount_net < 0) FROM stg
    UNION ALL SELECT 'dim_order', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM dim_order
    UNION ALL SELECT 'dim_order', 'order_id', 'unique', count(*) - count(DISTINCT order_id) FROM dim_order
    UNION ALL SELECT 'dim_store', 'store_id', 'not_null', count(*) FILTER (WHERE store_id IS NULL) FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_id', 'unique', count(*) - count(DISTINCT store_id) FROM dim_store
    UNION ALL SELECT 'dim_product', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_id', 'unique', count(*) - count(DISTINCT product_id) FROM dim_product
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL)
        FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', count(*) - count(DISTINCT customer_id) FROM dim_customer
    UNION ALL SELECT 'dim_date', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'date', 'unique',
        (SELECT count(*) FROM (SELECT date FROM dim_date WHERE date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'keyed_sales', 'order_id', 'relationship', count(*) FROM keyed_sales
        WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM dim_order)
    UNION ALL SELECT 'keyed_sales', 'store_id', 'relationship', count(*) FROM keyed_sales
        WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store)
    UNION ALL SELECT 'keyed_sales', 'customer_id', 'relationship', count(*) FROM keyed_sales
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
    UNION ALL SELECT 'keyed_sales', 'product_id', 'relationship', count(*) FROM keyed_sales
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
)
SELECT r.rule_id, r.table_name, r.column_name, r.check_kind, CAST(c.n AS BIGINT) AS failures,
       coalesce(c.n = 0, false) AS passed
FROM quality_rules r LEFT JOIN checks c ON r.table_name = c.t AND r.column_name = c.c AND r.check_kind = c.k
"""

# ---------------------------------------------------------------- staged-line analyses

_RAW = (
    "order_number, store_name, store_address, store_postcode, store_town, customer_last_name, "
    "customer_first_name, customer_status, customer_birth_date, customer_address, customer_postcode, "
    "customer_town, customer_country, customer_phone, customer_email, delivery_date, order_date, "
    "product_label, product_brand, vat_code, department, quantity_ordered, quantity_delivered, "
    "unit_price_net, amount_net"
)

LATE_LOADED_LINES = (
    "WITH" + STAGED_SALES + """
SELECT * FROM (
    SELECT sales_id, order_date, load_timestamp,
           CAST(datediff('day', order_date, CAST(load_timestamp AS DATE)) AS INTEGER) AS lag_days
    FROM stg) WHERE lag_days > 7
"""
)
CHANGED_SALES_ROWS = (
    "WITH" + STAGED_SALES + f"""
, stamped AS (SELECT * FROM stg WHERE sales_id IS NOT NULL AND load_timestamp IS NOT NULL)
SELECT l.sales_id, l.loads, v.versions, l.first_load, l.last_load
FROM (SELECT sales_id, count(DISTINCT load_timestamp) AS loads, min(load_timestamp) AS first_load,
             max(load_timestamp) AS last_load
      FROM stamped GROUP BY sales_id HAVING count(DISTINCT load_timestamp) >= 2) l
JOIN (SELECT sales_id, count(*) AS versions FROM (SELECT DISTINCT sales_id, {_RAW} FROM stamped) GROUP BY sales_id) v
  ON l.sales_id = v.sales_id
"""
)
CUSTOMER_VALUE = (
    "WITH" + STAGED_SALES + """
SELECT customer_email, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(amount_net) AS DECIMAL(22,2)) AS net_spend, min(order_date) AS first_order,
       max(order_date) AS last_order
FROM stg WHERE customer_email IS NOT NULL GROUP BY customer_email
"""
)
CUSTOMER_ADDRESS_HISTORY = (
    "WITH" + STAGED_SALES + """
SELECT *, count(*) OVER (PARTITION BY customer_email) AS versions FROM (
    SELECT customer_email, customer_address, customer_postcode, customer_town, min(order_date) AS first_seen,
           max(order_date) AS last_seen, count(*) AS lines
    FROM stg WHERE customer_email IS NOT NULL GROUP BY ALL)
"""
)
DELIVERY_FILL_RATE = (
    "WITH" + STAGED_SALES + f"""
SELECT product_label, ordered, delivered, unfilled_lines, {_signed_pct("delivered", "ordered")} AS fill_rate
FROM (SELECT product_label, CAST(sum(quantity_ordered) AS BIGINT) AS ordered,
             CAST(sum(quantity_delivered) AS BIGINT) AS delivered,
             count(*) FILTER (WHERE quantity_delivered < quantity_ordered) AS unfilled_lines
      FROM stg GROUP BY product_label)
"""
)
DELIVERY_DELAY_BY_STORE = (
    "WITH" + STAGED_SALES + """
SELECT store_name, count(*) AS lines, avg(delay) AS avg_delay, CAST(max(delay) AS INTEGER) AS max_delay
FROM (SELECT store_name, datediff('day', order_date, delivery_date) AS delay FROM stg
      WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL)
GROUP BY store_name
"""
)
REVENUE_RECONCILIATION = STAR + """
SELECT level, lines, net, lines - (SELECT count(*) FROM stg) AS excess_lines FROM (
    SELECT 'staging' AS level, count(*) AS lines, CAST(sum(amount_net) AS DECIMAL(22,2)) AS net FROM stg
    UNION ALL SELECT 'keyed', count(*), CAST(sum(amount_net) AS DECIMAL(22,2)) FROM keyed_sales
    UNION ALL SELECT 'fact', count(*), CAST(sum(amount_net) AS DECIMAL(22,2)) FROM fact_sales)
"""

# ---------------------------------------------------------------- incremental staging

_LATEST_STAGED = (
    "WITH" + STAGED_SALES + """
, stamped AS (SELECT * FROM stg WHERE load_timestamp IS NOT NULL)
SELECT s.* FROM stamped s
WHERE s.sales_id IS NULL
   OR s.load_timestamp = (SELECT max(t.load_timestamp) FROM stamped t WHERE t.sales_id = s.sales_id)
"""
)
STAGE_SALES_INCREMENTAL = _LATEST_STAGED
STREAM_SALES_TO_STAGING = _LATEST_STAGED
NEW_SALES_ROWS = """
SELECT * FROM purchase_lines
WHERE CASE WHEN (SELECT max(load_timestamp) FROM purchase_lines WHERE load_timestamp < TIMESTAMP '2025-01-01')
                IS NULL THEN true
           ELSE load_timestamp > (SELECT max(load_timestamp) FROM purchase_lines
                                  WHERE load_timestamp < TIMESTAMP '2025-01-01') END
"""
UPSERT_SALES = (
    "WITH" + STAGED_SALES + """
, target AS (SELECT * FROM stg WHERE load_timestamp < TIMESTAMP '2025-01-01'),
batch AS (SELECT * FROM stg WHERE load_timestamp >= TIMESTAMP '2025-01-01')
SELECT * FROM target WHERE sales_id IS NULL OR sales_id NOT IN (SELECT sales_id FROM batch WHERE sales_id IS NOT NULL)
UNION ALL SELECT * FROM batch
"""
)
STREAM_REVENUE_BY_ORDER_DAY = """
SELECT order_date, store_name, count(*) AS lines, CAST(sum(amount_net) AS DECIMAL(22,2)) AS net
FROM purchase_lines GROUP BY order_date, store_name
"""


def _size(name: str) -> str:
    if name not in SIZE_LIMITS:
        return "NULL::INT"
    return f"length({name})" if name in TEXT_LIMITS else f"length(replace({name}::VARCHAR, '-', ''))"


CONFORM_RAW_SALES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count({name}) AS filled_lines, max({_size(name)}) AS longest,
       count(*) FILTER ({_size(name)} > {SIZE_LIMITS.get(name, 0)}) AS oversized_lines
FROM purchase_lines"""
    for name in RAW_NAMES
)

# All characters with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

CLEAN_SALES_STAR = f"""
WITH trimmed AS (
    SELECT * REPLACE ({", ".join(f"nullif(regexp_replace({n}, '^{WHITE_SPACE}|{WHITE_SPACE}$', '', 'g'), '') AS {n}" for n in TEXT_LIMITS)})
    FROM purchase_lines
),
cleaned AS (SELECT * REPLACE (upper(store_name) AS store_name, lower(customer_email) AS customer_email) FROM trimmed),
aged AS (
    SELECT *, rank() OVER (
        PARTITION BY {", ".join(n for n in RAW_NAMES if n not in ("quantity_delivered", "amount_net"))}
        ORDER BY load_timestamp DESC NULLS LAST) AS age
    FROM cleaned
),
lines AS (SELECT DISTINCT {", ".join(RAW_NAMES)} FROM aged WHERE age = 1)
SELECT order_number::VARCHAR || '_' || strftime(order_date, '%Y-%m-%d') || '_' || product_label AS sales_id,
       order_number, order_date, delivery_date, store_name, customer_email, product_label, product_brand, vat_code,
       quantity_ordered, quantity_delivered, amount_net,
       round(amount_net * (1 + coalesce(rate, 0)), 2)::DECIMAL(14,2) AS amount_gross
FROM lines LEFT JOIN vat_rates USING (vat_code)
"""

CUSTOMER_OFFERS = f"""
WITH bought AS (SELECT * FROM purchase_lines WHERE order_number IS NOT NULL AND product_label IS NOT NULL),
baskets AS (SELECT DISTINCT order_number, product_label AS label FROM bought),
totals AS (SELECT label, count(*) AS n FROM baskets GROUP BY label),
pairs AS (
    SELECT a.label AS x, b.label AS y, count(*) AS n
    FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.label <> b.label
    GROUP BY ALL HAVING count(*) >= 10
),
rules AS (
    SELECT x, y, {_pct("pairs.n", "tx.n")} AS confidence
    FROM pairs JOIN totals tx ON tx.label = x JOIN totals ty ON ty.label = y
    WHERE pairs.n * (SELECT count(DISTINCT order_number) FROM baskets) > tx.n * ty.n
),
owned AS (SELECT DISTINCT lower(customer_email) AS email, product_label AS label FROM bought WHERE customer_email IS NOT NULL),
best AS (
    SELECT email, y, x, confidence
    FROM owned JOIN rules ON label = x
    WHERE NOT EXISTS (FROM owned o WHERE o.email = owned.email AND o.label = y)
    QUALIFY row_number() OVER (PARTITION BY email, y ORDER BY confidence DESC, x) = 1
)
SELECT email, (row_number() OVER (PARTITION BY email ORDER BY confidence DESC, y))::INT AS offer_rank, y, x, confidence
FROM best
QUALIFY offer_rank <= 5
"""


# Staging with and without the loads of the first quarter of 2025, and what differs, repeats kept.
WITHDRAW_LOADS = (
    "WITH" + STAGED_SALES + """
, stamped AS (SELECT * FROM stg WHERE load_timestamp IS NOT NULL),
good AS (
    SELECT * FROM stamped
    WHERE NOT (load_timestamp >= TIMESTAMP '2025-01-01' AND load_timestamp < TIMESTAMP '2025-04-01')
),
before AS (
    SELECT * FROM stamped s WHERE sales_id IS NULL
       OR load_timestamp = (SELECT max(load_timestamp) FROM stamped o WHERE o.sales_id = s.sales_id)
),
after AS (
    SELECT * FROM good s WHERE sales_id IS NULL
       OR load_timestamp = (SELECT max(load_timestamp) FROM good o WHERE o.sales_id = s.sales_id)
)
SELECT 'withdrawn' AS change, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL
SELECT 'restored', * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)
"""
)

# Every staged row counts from its own load until the next one that brings its sales id.
REFRESH_MONTHLY_REVENUE = (
    "WITH" + STAGED_SALES + """
, staged AS (
    SELECT s.load_timestamp AS since, year(delivery_date) AS year, month(delivery_date) AS month,
           CASE WHEN rate IS NULL THEN amount_net ELSE CAST(round(amount_net * (1 + rate), 2) AS DECIMAL(14,2)) END AS amount,
           (SELECT min(o.load_timestamp) FROM stg o WHERE o.sales_id = s.sales_id AND o.load_timestamp > s.load_timestamp) AS until
    FROM stg s LEFT JOIN vat_rates v USING (vat_code) WHERE s.load_timestamp IS NOT NULL
),
touched AS (
    SELECT since AS load_timestamp, year, month FROM staged
    UNION SELECT until, year, month FROM staged WHERE until IS NOT NULL
)
SELECT t.load_timestamp, t.year, t.month,
       CAST(sum(amount) FILTER (WHERE since < t.load_timestamp AND (until IS NULL OR until >= t.load_timestamp)) AS DECIMAL(24,2)),
       CAST(sum(amount) FILTER (WHERE since <= t.load_timestamp AND (until IS NULL OR until > t.load_timestamp)) AS DECIMAL(24,2))
FROM touched t JOIN staged s ON s.year IS NOT DISTINCT FROM t.year AND s.month IS NOT DISTINCT FROM t.month
GROUP BY ALL
"""
)


# White space as Unicode defines it.
_WHITE = " || ".join(f"chr({c})" for c in [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288])


def _tracked(dimension: str, key: str, brand: str, attribute: str) -> str:
    text = lambda c: f"nullif(upper(trim(CAST({c} AS VARCHAR), {_WHITE})), '')"
    return f"""SELECT '{dimension}' AS dimension, {text(key)} AS key_value, {text(brand) if brand else "NULL"} AS key_brand,
    '{attribute}' AS attribute, {text(attribute)} AS value, order_date, load_timestamp FROM purchase_lines"""


_DETAILS = [
    *(("customer", "customer_email", "", f"customer_{a}") for a in (
        "last_name", "first_name", "status", "birth_date", "address", "postcode", "town", "country", "phone")),
    *(("store", "store_name", "", f"store_{a}") for a in ("address", "postcode", "town")),
    *(("product", "product_label", "product_brand", a) for a in ("vat_code", "department")),
]

TRACK_DIMENSION_HISTORY = f"""
WITH details AS ({" UNION ALL ".join(_tracked(*d) for d in _DETAILS)}),
daily AS (
    SELECT * FROM details WHERE order_date IS NOT NULL AND key_value IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, key_value, key_brand, attribute, order_date
                               ORDER BY load_timestamp DESC NULLS LAST, value DESC) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY dimension, key_value, key_brand, attribute ORDER BY order_date)
)
SELECT dimension, key_value, key_brand, attribute, value, order_date AS valid_from,
       lead(order_date) OVER (PARTITION BY dimension, key_value, key_brand, attribute ORDER BY order_date) - 1 AS valid_to
FROM starts
"""
