"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one self-contained query over views named ``product_feed``,
``customer_sheet`` and ``order_lines``. They restate the rules independently of the Spark
code, for tests that compare the two. DuckDB differs from Spark in ways the text works
around: its regular expressions have no look-ahead and a ``\\s`` without the vertical tab,
it sorts NULLs last, and it rounds a double cast straight to DECIMAL differently, so profits
go through their shortest text first.
"""

WS = r"[ \t\n\x0B\f\r]"

NAME_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace({c}, "
    rf"'[^a-zA-Z \t\n\x0B\f\r'']', '', 'g'), '{WS}+', ' ', 'g'), '^[^a-zA-Z]+', ''), "
    rf"'{WS}([a-z])', '\1', 'g'), ' ')"
)


def name(c: str) -> str:
    return NAME_SQL.format(c=c)


def phone(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    base = f"substr({d}, 1, 3) || '-' || substr({d}, 4, 3) || '-' || substr({d}, 7, 4)"
    return (
        f"CASE WHEN length({d}) = 10 THEN {base} "
        f"WHEN length({d}) > 10 THEN {base} || 'x' || substr({d}, 11, 20) ELSE 'Invalid phone' END"
    )


def email(c: str) -> str:
    return f"replace({c}, chr(10), '')"


def address(c: str) -> str:
    return f"regexp_replace({c}, '\\n+', ' ', 'g')"


def day_first(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def cents(c: str, p: int = 20) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},2))"


PLAIN = "'[+-]?[0-9]+(\\.[0-9]+)?'"


def price(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {PLAIN}) THEN TRY_CAST({c} AS FLOAT) END"


CLEAN_EMAIL_SQL = f"SELECT row_id, {email('email')} AS email FROM customer_sheet"
CLEAN_ADDRESS_SQL = f"SELECT row_id, {address('address')} AS address FROM customer_sheet"
CLEAN_NAME_SQL = f"SELECT row_id, {name('customer_name')} AS customer_name FROM customer_sheet"
CLEAN_PHONE_SQL = f"SELECT row_id, {phone('phone')} AS phone FROM customer_sheet"

DROP_MISSING_NAMES_SQL = f"""
SELECT row_id, customer_name FROM (
  SELECT row_id, {name('customer_name')} AS customer_name FROM customer_sheet WHERE sheet = 'Worksheet'
) WHERE customer_name IS NOT NULL AND customer_name <> 'NaN'
"""

CLEANSED = f"""
  SELECT row_id, snapshot_at, customer_id, {name('customer_name')} AS customer_name, {email('email')} AS email,
         {phone('phone')} AS phone, {address('address')} AS address, segment, country, city, state,
         postal_code, region
  FROM customer_sheet WHERE sheet = 'Worksheet'
"""

CLEANSE_CUSTOMERS_SQL = f"""
SELECT * FROM ({CLEANSED}) WHERE customer_name IS NOT NULL AND customer_name <> 'NaN'
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT row_id, order_id, {day_first('order_date')} AS order_date, {day_first('ship_date')} AS ship_date
FROM order_lines
"""

ROUND_PROFIT_SQL = f"SELECT row_id, {cents('profit')} AS profit FROM order_lines"

AUDIT_STAMP_SQL = """
SELECT *, (SELECT max(landed_at) FROM order_lines) AS record_creation_timestamp FROM order_lines
"""

DATE_PARSE_REJECTS_SQL = f"""
SELECT row_id, landing_file, column_name, raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'bad_day' ELSE 'bad_shape' END AS reason
FROM (
  SELECT row_id, landing_file, 'order_date' AS column_name, order_date AS raw, {day_first('order_date')} AS d FROM order_lines
  UNION ALL
  SELECT row_id, landing_file, 'ship_date', ship_date, {day_first('ship_date')} FROM order_lines
) WHERE raw IS NOT NULL AND d IS NULL
"""

FIRST_ARRIVALS = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at, landing_file,
      order_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST,
      customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
      discount NULLS FIRST, profit NULLS FIRST) AS rn
    FROM order_lines) WHERE rn = 1
"""

DEDUPE_ORDER_LINES_SQL = f"SELECT * FROM ({FIRST_ARRIVALS})"

DUPLICATE_ORDER_LINES_SQL = """
SELECT row_id, count(*) AS copies,
       count(DISTINCT (row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                       quantity, price, discount, profit)) AS versions,
       count(DISTINCT landing_file) AS files
FROM order_lines GROUP BY row_id HAVING count(*) > 1
"""

LATE_ORDER_LINES_SQL = f"""
WITH f AS (SELECT landing_file, {day_first('order_date')} AS od,
                  CAST(timezone('UTC', landed_at) AS DATE) AS ld FROM ({FIRST_ARRIVALS})),
     g AS (SELECT *, coalesce(ld >= date_trunc('month', od) + INTERVAL 2 MONTH, false) AS late FROM f)
SELECT landing_file, count(*) AS line_count, sum(CASE WHEN late THEN 1 ELSE 0 END) AS late_count,
       CAST(max(CASE WHEN late THEN ld - od END) AS INTEGER) AS max_late_days
FROM g GROUP BY landing_file
"""

SHIP_DELAY_BY_MODE_SQL = f"""
WITH d AS (SELECT ship_mode, {day_first('order_date')} AS od, {day_first('ship_date')} AS sd FROM order_lines)
SELECT ship_mode, CAST(year(od) AS INTEGER) AS year, count(*) AS line_count, avg(sd - od) AS avg_days,
       CAST(max(sd - od) AS INTEGER) AS max_days, sum(CASE WHEN sd < od THEN 1 ELSE 0 END) AS negative_count
FROM d WHERE od IS NOT NULL AND sd IS NOT NULL GROUP BY ship_mode, year(od)
"""

PRODUCT_FEED_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT line_id, landing_file, product_id, price_per_product AS price_text,
    CASE WHEN product_id IS NULL OR regexp_replace(product_id, '^{WS}+|{WS}+$', '', 'g') = '' THEN 'missing_id'
         WHEN product_id <> regexp_replace(product_id, '^{WS}+|{WS}+$', '', 'g') THEN 'padded_id'
         WHEN price_per_product IS NULL THEN 'missing_price'
         WHEN NOT regexp_full_match(price_per_product, {PLAIN}) THEN 'bad_price' END AS reason
  FROM product_feed) WHERE reason IS NOT NULL
"""

DEDUPE_PRODUCTS_SQL = """
SELECT line_id, product_id, category, sub_category, product_name, state, price_per_product FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_id DESC) AS rn
  FROM product_feed WHERE landed_at = (SELECT max(landed_at) FROM product_feed)) WHERE rn = 1
"""

# Final product attributes: the last record of the latest batch holding each product.
PRODUCTS = f"""
  SELECT product_id, category, sub_category, product_name, state, {price('price_per_product')} AS price, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, line_id DESC) AS rn
        FROM product_feed) WHERE rn = 1
"""

# Current customer values: the last surviving row (highest row_id) of the latest snapshot
# listing each key. NULL keys are left out; they never match an order line.
CURRENT_CUSTOMERS = f"""
  SELECT customer_id, customer_name, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_at DESC, row_id DESC) AS rn
    FROM ({CLEANSE_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

ENRICHED = f"""
  SELECT o.customer_id, o.discount, o.order_date, o.order_id, o.price, o.product_id, o.profit, o.quantity,
         o.row_id, o.ship_date, o.ship_mode,
         coalesce(p.category, 'unknown') AS product_category, coalesce(p.sub_category, 'unknown') AS product_sub_category,
         coalesce(c.customer_name, 'unknown') AS customer_name, coalesce(c.country, 'unknown') AS customer_country
  FROM order_lines o
  LEFT JOIN ({PRODUCTS}) p ON o.product_id = p.product_id
  LEFT JOIN ({CURRENT_CUSTOMERS}) c ON o.customer_id = c.customer_id
"""

ENRICH_ORDERS_SQL = f"SELECT * FROM ({ENRICHED})"

FACT = f"""
  SELECT * REPLACE ({day_first('order_date')} AS order_date, {day_first('ship_date')} AS ship_date,
                    {cents('profit')} AS profit)
  FROM ({ENRICHED})
"""

GOLD = f"""
  SELECT CAST(year(order_date) AS INTEGER) AS year, product_category, product_sub_category, customer_name,
         CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit
  FROM ({FACT}) GROUP BY ALL
"""

GOLD_PROFIT_REFRESH_SQL = f"SELECT * FROM ({GOLD})"


def report(keys: str) -> str:
    return (
        f"SELECT {keys}, CAST(sum(total_profit) AS DECIMAL(30,2)) AS total_profit FROM ({GOLD}) "
        f"GROUP BY {keys} ORDER BY " + ", ".join(f"{k.strip()} NULLS FIRST" for k in keys.split(","))
    )


PROFIT_BY_YEAR_SQL = report("year")
PROFIT_BY_YEAR_CATEGORY_SQL = report("year, product_category")
PROFIT_BY_CUSTOMER_SQL = report("customer_name")
PROFIT_BY_CUSTOMER_YEAR_SQL = report("customer_name, year")

PROFIT_BY_COUNTRY_YEAR_SQL = f"""
SELECT customer_country, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(profit) AS DECIMAL(30,2)) AS total_profit,
       count(*) AS line_count
FROM ({FACT}) GROUP BY ALL
"""

TOP_CUSTOMERS_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, customer_id, customer_name, total_profit FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_profit DESC, customer_id) AS rank FROM (
    SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, max(customer_name) AS customer_name,
           CAST(sum(profit) AS DECIMAL(30,2)) AS total_profit
    FROM ({FACT}) WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
  WHERE total_profit IS NOT NULL) WHERE rank <= 10
"""

UNMATCHED_ORDER_KEYS_SQL = f"""
SELECT 'product' AS kind, product_id AS code, count(*) AS line_count, min(landed_at) AS first_landed_at
FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM ({PRODUCTS}) p WHERE p.product_id = o.product_id) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*), min(landed_at)
FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_CUSTOMERS}) c WHERE c.customer_id = o.customer_id) GROUP BY customer_id
"""

CUSTOMER_NAMESAKES_SQL = f"""
SELECT customer_name, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM ({CURRENT_CUSTOMERS}) GROUP BY customer_name HAVING count(*) >= 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS n FROM i GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM i) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

# Every customer version: a snapshot's row that differs from the key's row before it.
VERSIONS = f"""
  SELECT customer_id, segment, snapshot_at AS valid_from,
         coalesce(lead(snapshot_at) OVER k, TIMESTAMPTZ '2099-12-31 23:59:59+00') AS valid_to, row_number() OVER k AS version
  FROM (
    SELECT *, lag(v) OVER (PARTITION BY customer_id ORDER BY snapshot_at) AS before FROM (
      SELECT customer_id, segment, snapshot_at, (customer_name, email, phone, address, segment, country, city, state, postal_code, region) AS v
      FROM ({CLEANSE_CUSTOMERS_SQL}) QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_at ORDER BY row_id DESC) = 1))
  WHERE before IS DISTINCT FROM v WINDOW k AS (PARTITION BY customer_id ORDER BY snapshot_at)
"""

SEGMENT_PROFIT_AT_ORDER_DATE_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS order_month, coalesce(segment, 'unknown') AS segment,
       CAST(sum(p) AS DECIMAL(30,2)) AS total_profit, count(*) AS line_count
FROM (SELECT customer_id, {day_first('order_date')} AS d, {cents('profit')} AS p FROM order_lines) o
LEFT JOIN ({VERSIONS}) v ON o.customer_id = v.customer_id AND d::TIMESTAMPTZ < valid_to AND (valid_from <= d::TIMESTAMPTZ OR version = 1)
GROUP BY ALL
"""

PROFIT_RESTATEMENTS_SQL = f"""
WITH l AS (SELECT date_trunc('month', {day_first('order_date')}) AS om, date_trunc('month', timezone('UTC', landed_at)) AS cm,
                  {cents('profit')} AS p FROM order_lines)
SELECT CAST(om AS DATE) AS order_month, CAST(c.close AS DATE) AS close_month, count(*) AS line_count,
       CAST(sum(p) AS DECIMAL(30,2)) AS total_profit,
       CAST(coalesce(sum(CASE WHEN cm = close THEN p END), 0) AS DECIMAL(30,2)) AS added_profit
FROM l JOIN (SELECT DISTINCT cm AS close FROM l) c ON l.cm <= c.close GROUP BY om, c.close
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT c.customer_id, CAST(sum(f.profit) AS DECIMAL(30,2)) AS total_profit, count(DISTINCT f.order_id) AS order_count,
       CAST(date_trunc('month', min(f.order_date)) AS DATE) AS first_order_month,
       CAST(date_trunc('month', max(f.order_date)) AS DATE) AS last_order_month
FROM ({CURRENT_CUSTOMERS}) c LEFT JOIN ({FACT}) f ON f.customer_id = c.customer_id GROUP BY c.customer_id
"""

CATEGORY_MARGIN_BY_MONTH_SQL = f"""
SELECT *, total_profit::DOUBLE / nullif(total_price, 0) AS margin FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_category,
         CAST(sum(profit) FILTER (price IS NOT NULL) AS DECIMAL(30,2)) AS total_profit,
         sum(price) FILTER (profit IS NOT NULL) AS total_price
  FROM ({FACT}) GROUP BY ALL)
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {day_first('order_date')}) AS DATE) AS m
           FROM order_lines WHERE customer_id IS NOT NULL AND {day_first('order_date')} IS NOT NULL),
     c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM a),
     s AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM c GROUP BY cohort)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, m) AS INTEGER) AS months_since, count(*) AS active_customers,
       any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM c JOIN s ON c.cohort = s.cohort GROUP BY c.cohort, m
"""


def _repaired(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) OVER o = 1 AND order_id IS NOT NULL THEN max({c}) OVER o END"


REPAIR_ORDER_LINES_SQL = f"""
SELECT row_id, order_id, coalesce(od, od2) AS order_date, coalesce(sd, sd2) AS ship_date, coalesce(customer_id, c2) AS customer_id,
       list_filter([CASE WHEN od IS NULL AND od2 IS NOT NULL THEN 'order_date' END,
                    CASE WHEN sd IS NULL AND sd2 IS NOT NULL THEN 'ship_date' END,
                    CASE WHEN customer_id IS NULL AND c2 IS NOT NULL THEN 'customer_id' END], lambda x: x IS NOT NULL) AS repaired_columns
FROM (SELECT *, {_repaired('od')} AS od2, {_repaired('sd')} AS sd2, {_repaired('customer_id')} AS c2
      FROM (SELECT *, {day_first('order_date')} AS od, {day_first('ship_date')} AS sd FROM order_lines)
      WINDOW o AS (PARTITION BY order_id))
"""

REFERENCE_SQL = {
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "segment_profit_at_order_date": SEGMENT_PROFIT_AT_ORDER_DATE_SQL,
    "profit_restatements": PROFIT_RESTATEMENTS_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "category_margin_by_month": CATEGORY_MARGIN_BY_MONTH_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
    "clean_email": CLEAN_EMAIL_SQL,
    "clean_address": CLEAN_ADDRESS_SQL,
    "clean_name": CLEAN_NAME_SQL,
    "clean_phone": CLEAN_PHONE_SQL,
    "drop_missing_names": DROP_MISSING_NAMES_SQL,
    "cleanse_customers": CLEANSE_CUSTOMERS_SQL,
    "parse_order_dates": PARSE_ORDER_DATES_SQL,
    "round_profit": ROUND_PROFIT_SQL,
    "audit_stamp": AUDIT_STAMP_SQL,
    "ship_delay_by_mode": SHIP_DELAY_BY_MODE_SQL,
    "product_feed_rejects": PRODUCT_FEED_REJECTS_SQL,
    "dedupe_products": DEDUPE_PRODUCTS_SQL,
    "enrich_orders": ENRICH_ORDERS_SQL,
    "gold_profit_refresh": GOLD_PROFIT_REFRESH_SQL,
    "profit_by_country_year": PROFIT_BY_COUNTRY_YEAR_SQL,
    "top_customers_by_year": TOP_CUSTOMERS_BY_YEAR_SQL,
    "unmatched_order_keys": UNMATCHED_ORDER_KEYS_SQL,
    "customer_namesakes": CUSTOMER_NAMESAKES_SQL,
}
