"""DuckDB statements that compute what the jobs compute, for testing the jobs.

Each `*_SQL` constant is one complete DuckDB query over the export tables registered
as views under their names (`store_lines`, `store_lines_delta`,
`store_lines_malformed`, `store_returns`, `monthly_figures`). The statements state the rules
directly, in SQL and on one machine, and cast results to the jobs' column types,
so a test can compare the two row for row. They are tests, not part of any job.

Where a job's result is open (which of two equally good records wins, which id a
new member gets), the statement makes the same choice as the job: ties broken by the
remaining columns in ascending order with nulls last, and new geography ids numbered
in address order after the largest existing id.
"""

from __future__ import annotations

# Blanks ignored around typed values: space and tab.
_BLANKS = "' ' || chr(9)"


def _stripped(col: str) -> str:
    return f"trim({col}, {_BLANKS})"


def _int(col: str) -> str:
    s = _stripped(col)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS INTEGER) END"


def _dec(col: str, precision: int, scale: int) -> str:
    s = _stripped(col)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN try_cast({s} AS DECIMAL({precision},{scale})) END"
    )


def _date(col: str) -> str:
    s = _stripped(col)
    return (
        f"CAST(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) + INTERVAL 7 YEAR END AS DATE)"
    )


def _typed_select(table: str) -> str:
    return f"""SELECT
    {_int('row_id')} AS row_id,
    order_id,
    {_date('order_date')} AS order_date,
    {_date('ship_date')} AS ship_date,
    ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
    product_id, category, sub_category, product_name,
    {_dec('sales', 18, 4)} AS sales,
    {_int('quantity')} AS quantity,
    {_dec('discount', 6, 4)} AS discount,
    {_dec('profit', 18, 4)} AS profit
  FROM {table}"""


_ADDRESS_PARTS = ("country", "region", "state", "city", "postal_code")
_ADDRESS = ", ".join(_ADDRESS_PARTS)
_ADDRESS_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _ADDRESS.split(", "))
_FACT_COLUMNS = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, "
    "geography_id, sales, quantity, discount, profit"
)


def _geography(name: str, typed: str, start: str = "0") -> str:
    return f"""{name} AS (
  SELECT CAST({start} + row_number() OVER (ORDER BY {_ADDRESS_ORDER}) AS BIGINT) AS geography_id, {_ADDRESS}
  FROM (SELECT DISTINCT {_ADDRESS} FROM {typed} WHERE country IS NOT NULL) AS a
)"""


def _fact(name: str, typed: str, geography: str) -> str:
    return f"""{name} AS (
  SELECT t.row_id, t.order_id, t.order_date, t.ship_date, t.ship_mode, t.customer_id, t.product_id,
         g.geography_id, t.sales, t.quantity, t.discount, t.profit
  FROM {typed} AS t JOIN {geography} AS g USING ({_ADDRESS})
)"""


def _products(name: str, typed: str) -> str:
    return f"""{name} AS (
  SELECT product_id, category, sub_category, product_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY line_count DESC, product_name ASC NULLS LAST, category ASC NULLS LAST, sub_category ASC NULLS LAST
    ) AS pick
    FROM (
      SELECT product_id, category, sub_category, product_name, count(*) AS line_count
      FROM {typed} WHERE product_id IS NOT NULL GROUP BY ALL
    ) AS counted
  ) AS ranked WHERE pick = 1
)"""


def _customers(name: str, typed: str) -> str:
    return f"""{name} AS (
  SELECT DISTINCT customer_id, customer_name, segment FROM {typed} WHERE customer_id IS NOT NULL
)"""


def _calendar(name: str, end_exclusive: str = "2025-01-01") -> str:
    return f"""{name} AS (
  SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month,
         CAST(date_trunc('month', d) AS DATE) AS start_of_month
  FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '{end_exclusive}', INTERVAL 1 DAY) AS r(d)
)"""


# The warehouse of a full load of store_lines.
_LOADED = ",\n".join(
    [
        f"typed AS ({_typed_select('store_lines')})",
        _customers("dim_customer", "typed"),
        _products("dim_product", "typed"),
        _geography("dim_geography", "typed"),
        _calendar("dim_date"),
        _fact("fact", "typed", "dim_geography"),
    ]
)

# The same warehouse refreshed with store_lines_delta: first load wins, unseen
# members and lines are appended, new addresses numbered after the largest id.
_REFRESHED = ",\n".join(
    [
        _LOADED,
        f"delta AS ({_typed_select('store_lines_delta')})",
        _customers("delta_customers", "delta"),
        _products("delta_products", "delta"),
        """new_customers AS (
  SELECT * FROM delta_customers AS c
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer AS e WHERE e.customer_id = c.customer_id)
)""",
        """new_products AS (
  SELECT * FROM delta_products AS p
  WHERE NOT EXISTS (SELECT 1 FROM dim_product AS e WHERE e.product_id = p.product_id)
)""",
        f"""unseen_addresses AS (
  SELECT DISTINCT {_ADDRESS} FROM delta AS d
  WHERE country IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dim_geography AS g
    WHERE g.country IS NOT DISTINCT FROM d.country AND g.region IS NOT DISTINCT FROM d.region
      AND g.state IS NOT DISTINCT FROM d.state AND g.city IS NOT DISTINCT FROM d.city
      AND g.postal_code IS NOT DISTINCT FROM d.postal_code)
)""",
        _geography(
            "new_geographies",
            "unseen_addresses",
            "(SELECT coalesce(max(geography_id), 0) FROM dim_geography)",
        ),
        f"""geography_after AS (
  SELECT * FROM dim_geography UNION ALL SELECT * FROM new_geographies
)""",
        _fact(
            "new_facts",
            "(SELECT * FROM delta AS d WHERE NOT EXISTS (SELECT 1 FROM fact AS f WHERE f.row_id = d.row_id))",
            "geography_after",
        ),
        f"""fact_after AS (
  SELECT {_FACT_COLUMNS} FROM fact UNION ALL SELECT {_FACT_COLUMNS} FROM new_facts
)""",
        """customer_after AS (SELECT * FROM dim_customer UNION ALL SELECT * FROM new_customers)""",
        """product_after AS (SELECT * FROM dim_product UNION ALL SELECT * FROM new_products)""",
    ]
)


def _monthly(fact: str) -> str:
    return f"""SELECT d.start_of_month, d.year, d.month_number, d.month_name, d.year_month,
    CAST(sum(f.sales) AS DECIMAL(28,4)) AS sales, CAST(sum(f.profit) AS DECIMAL(28,4)) AS profit,
    CAST(sum(f.quantity) AS BIGINT) AS quantity,
    CAST(sum(f.discount) AS DOUBLE) / count(f.discount) AS avg_discount,
    count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
    count(DISTINCT f.product_id) AS products,
    CASE WHEN sum(f.sales) <> 0 THEN CAST(sum(f.profit) AS DOUBLE) / CAST(sum(f.sales) AS DOUBLE) END AS profit_margin
  FROM {fact} AS f JOIN dim_date AS d ON d.date_key = f.order_date
  GROUP BY ALL"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def _yoy(monthly: str) -> str:
    lag = "OVER (ORDER BY start_of_month)"
    return f"""SELECT *,
    {_ratio('sales - sales_ly', 'sales_ly')} AS sales_yoy_pct,
    {_ratio('profit - profit_ly', 'profit_ly')} AS profit_yoy_pct,
    {_ratio('orders - orders_ly', 'orders_ly')} AS orders_yoy_pct,
    {_ratio('customers - customers_ly', 'customers_ly')} AS customers_yoy_pct,
    profit_margin - profit_margin_ly AS profit_margin_delta
  FROM (SELECT *,
    lag(sales, 12) {lag} AS sales_ly, lag(profit, 12) {lag} AS profit_ly,
    lag(orders, 12) {lag} AS orders_ly, lag(customers, 12) {lag} AS customers_ly,
    lag(profit_margin, 12) {lag} AS profit_margin_ly
  FROM ({monthly}) AS m) AS l"""


def _ma(monthly: str) -> str:
    def mean(col: str, n: int) -> str:
        frame = f"OVER (ORDER BY start_of_month ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        return _ratio(f"sum({col}) {frame}", f"count({col}) {frame}")

    return f"""SELECT *, {mean('sales', 3)} AS sales_ma3, {mean('sales', 6)} AS sales_ma6,
    {mean('profit', 3)} AS profit_ma3, {mean('profit', 6)} AS profit_ma6
  FROM ({monthly}) AS m"""


def _seasonality(monthly: str) -> str:
    return f"""SELECT month_number, min(month_name) AS month_name,
    {_ratio('sum(sales)', 'count(sales)')} AS avg_monthly_sales
  FROM ({monthly}) AS m GROUP BY month_number"""


def _customer_sales(fact: str, customers: str) -> str:
    return f"""SELECT c.customer_id, c.customer_name, c.segment,
    CAST(sum(f.sales) AS DECIMAL(28,4)) AS sales, CAST(sum(f.profit) AS DECIMAL(28,4)) AS profit,
    CAST(sum(f.quantity) AS BIGINT) AS quantity,
    CAST(sum(f.discount) AS DOUBLE) / count(f.discount) AS avg_discount,
    count(DISTINCT f.order_id) AS orders, count(DISTINCT f.product_id) AS products,
    {_ratio('sum(f.sales)', 'count(DISTINCT f.order_id)')} AS avg_sales_per_order,
    {_ratio('sum(f.profit)', 'sum(f.sales)')} AS profit_margin
  FROM {fact} AS f JOIN {customers} AS c ON c.customer_id = f.customer_id
  GROUP BY ALL"""


def _ranked(customer_sales: str) -> str:
    order = "ORDER BY sales DESC, customer_id"
    return f"""SELECT customer_id, customer_name, segment, sales, profit, quantity, avg_discount, orders,
    products, avg_sales_per_order, profit_margin, customer_rank, total_customers, total_sales,
    {_ratio('sales', 'total_sales')} AS sales_share,
    {_ratio('running_sales', 'total_sales')} AS cum_sales_share,
    {_ratio('customer_rank', 'total_customers')} AS customer_pct_rank
  FROM (SELECT *,
    CAST(row_number() OVER ({order}) AS INTEGER) AS customer_rank,
    count(*) OVER () AS total_customers,
    CAST(sum(sales) OVER () AS DECIMAL(38,4)) AS total_sales,
    sum(sales) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales
  FROM ({customer_sales}) AS c) AS r"""


def _top_share(ranked: str) -> str:
    return f"""SELECT max(cum_sales_share) FILTER (WHERE customer_rank <= 0.20 * total_customers)
    AS top20pct_customers_sales_share
  FROM ({ranked}) AS r"""


def _headline(fact: str) -> str:
    return f"""SELECT CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(28,4)) AS total_profit,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS active_customers
  FROM {fact}"""


_PRODUCT_SALES = f"""SELECT p.product_id, p.category, p.sub_category, p.product_name,
    CAST(sum(f.sales) AS DECIMAL(28,4)) AS sales, CAST(sum(f.profit) AS DECIMAL(28,4)) AS profit,
    CAST(sum(f.quantity) AS BIGINT) AS quantity,
    CAST(sum(f.discount) AS DOUBLE) / count(f.discount) AS avg_discount,
    count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
    {_ratio('sum(f.sales)', 'count(DISTINCT f.order_id)')} AS avg_sales_per_order,
    {_ratio('sum(f.profit)', 'sum(f.sales)')} AS profit_margin
  FROM fact AS f JOIN dim_product AS p ON p.product_id = f.product_id
  GROUP BY ALL"""

_GEOGRAPHY_SALES = f"""SELECT g.geography_id, g.country, g.region, g.state, g.city, g.postal_code,
    CAST(sum(f.sales) AS DECIMAL(28,4)) AS sales, CAST(sum(f.profit) AS DECIMAL(28,4)) AS profit,
    CAST(sum(f.quantity) AS BIGINT) AS quantity,
    CAST(sum(f.discount) AS DOUBLE) / count(f.discount) AS avg_discount,
    count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
    {_ratio('sum(f.profit)', 'sum(f.sales)')} AS profit_margin
  FROM fact AS f JOIN dim_geography AS g ON g.geography_id = f.geography_id
  GROUP BY ALL"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def _totals(alias: str, source: str, money_type: str = "DECIMAL(38,4)") -> str:
    return (
        f"CAST(sum(sales) AS {money_type}) AS {alias}_sales, CAST(sum(profit) AS {money_type}) AS {alias}_profit "
        f"FROM ({source}) AS v"
    )


def _reconcile(name: str, view: str) -> str:
    return _with(
        _LOADED,
        f"""SELECT fs.fact_sales, vs.{name}_sales, fs.fact_profit, vs.{name}_profit
  FROM (SELECT {_totals('fact', 'SELECT * FROM fact', 'DECIMAL(28,4)')}) AS fs,
       (SELECT {_totals(name, view)}) AS vs""",
    )


_MONTHLY = _monthly("fact")
_CUSTOMER_SALES = _customer_sales("fact", "dim_customer")

TYPED_STAGING_SQL = f"{_typed_select('store_lines')}"

TYPING_REJECTS_SQL = f"""SELECT r.row_id, v.column_name, v.raw_value
FROM store_lines_malformed AS r, LATERAL (VALUES
  ('row_id', r.row_id, {_int('r.row_id')} IS NULL),
  ('order_date', r.order_date, {_date('r.order_date')} IS NULL),
  ('ship_date', r.ship_date, {_date('r.ship_date')} IS NULL),
  ('sales', r.sales, {_dec('r.sales', 18, 4)} IS NULL),
  ('quantity', r.quantity, {_int('r.quantity')} IS NULL),
  ('discount', r.discount, {_dec('r.discount', 6, 4)} IS NULL),
  ('profit', r.profit, {_dec('r.profit', 18, 4)} IS NULL)
) AS v(column_name, raw_value, failed)
WHERE v.raw_value IS NOT NULL AND v.failed"""

RAW_ROW_COUNT_SQL = "SELECT count(*) AS raw_rows FROM store_lines"
RAW_DATE_RANGE_SQL = (
    "SELECT min(order_date) AS min_order_date_raw, max(order_date) AS max_order_date_raw FROM store_lines"
)
TYPED_DATE_RANGE_SQL = _with(
    f"typed AS ({_typed_select('store_lines')})",
    """SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
    min(ship_date) AS min_ship_date, max(ship_date) AS max_ship_date FROM typed""",
)
TYPED_SALES_STATS_SQL = _with(
    f"typed AS ({_typed_select('store_lines')})",
    """SELECT min(sales) AS min_sales, max(sales) AS max_sales,
    CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales FROM typed""",
)
TYPED_COLUMN_TYPES_SQL = _with(
    f"typed AS ({_typed_select('store_lines')})",
    "SELECT lower(typeof(sales)) AS sales_type, lower(typeof(profit)) AS profit_type FROM typed LIMIT 1",
)

DIM_CUSTOMER_SQL = _with(_LOADED, "SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _with(_LOADED, "SELECT * FROM dim_product")
DIM_GEOGRAPHY_SQL = _with(_LOADED, "SELECT * FROM dim_geography")
FULL_WAREHOUSE_LOAD_SQL = _with(_LOADED, f"SELECT {_FACT_COLUMNS} FROM fact")
FACT_SALES_SQL = _with(
    ",\n".join(
        [
            f"typed AS ({_typed_select('store_lines_delta')})",
            _geography("dim_geography", "typed"),
            _fact("fact", "typed", "dim_geography"),
        ]
    ),
    f"SELECT {_FACT_COLUMNS} FROM fact",
)
FACT_SURPLUS_ROWS_SQL = FACT_SALES_SQL.replace(
    f"SELECT {_FACT_COLUMNS} FROM fact", "SELECT count(*) - count(DISTINCT row_id) AS duplicate_row_ids FROM fact"
)

SALES_MONTHLY_SQL = _with(_LOADED, _MONTHLY)
SALES_MONTHLY_YOY_SQL = _yoy("SELECT * FROM monthly_figures")
SALES_MONTHLY_MA_SQL = _ma("SELECT * FROM monthly_figures")
SEASONALITY_BY_MONTH_SQL = _seasonality("SELECT * FROM monthly_figures")
MONTHLY_YOY_FROM_LINES_SQL = _with(_LOADED, _yoy(_MONTHLY))
YOY_LATEST_MONTHS_SQL = _with(
    _LOADED,
    f"""SELECT start_of_month, sales, sales_ly, sales_yoy_pct, orders, orders_ly, orders_yoy_pct,
    profit_margin, profit_margin_ly, profit_margin_delta
  FROM ({_yoy(_MONTHLY)}) AS y ORDER BY start_of_month DESC LIMIT 20""",
)
MA_EARLIEST_MONTHS_SQL = _with(
    _LOADED,
    f"""SELECT start_of_month, sales, sales_ma3, sales_ma6, profit, profit_ma3, profit_ma6
  FROM ({_ma(_MONTHLY)}) AS m ORDER BY start_of_month LIMIT 12""",
)
SEASONALITY_FROM_LINES_SQL = _with(_LOADED, _seasonality(_MONTHLY))
HEADLINE_KPIS_SQL = _with(_LOADED, _headline("fact"))
CUSTOMER_SALES_SQL = _with(_LOADED, _CUSTOMER_SALES)
CUSTOMER_SALES_RANKED_SQL = _with(_LOADED, _ranked(_CUSTOMER_SALES))
TOP_CUSTOMERS_SHARE_SQL = _with(_LOADED, _top_share(_ranked(_CUSTOMER_SALES)))
PRODUCT_SALES_SQL = _with(_LOADED, _PRODUCT_SALES)
GEOGRAPHY_SALES_SQL = _with(_LOADED, _GEOGRAPHY_SALES)

RECONCILE_MONTHLY_SQL = _reconcile("monthly", _MONTHLY)
RECONCILE_CUSTOMER_SQL = _reconcile("customer", _CUSTOMER_SALES)
RECONCILE_PRODUCT_SQL = _reconcile("product", _PRODUCT_SALES)
RECONCILE_GEOGRAPHY_SQL = _reconcile("geography", _GEOGRAPHY_SALES)


def _view_totals(name: str, view: str) -> str:
    return (
        f"(SELECT count(*) AS {name}_rows, CAST(sum(sales) AS DECIMAL(38,4)) AS {name}_sales, "
        f"CAST(sum(profit) AS DECIMAL(38,4)) AS {name}_profit FROM ({view}) AS v) AS {name}"
    )


SEMANTIC_VIEW_TOTALS_SQL = _with(
    _LOADED,
    f"""SELECT * FROM {_view_totals('customer', _CUSTOMER_SALES)},
    {_view_totals('product', _PRODUCT_SALES)}, {_view_totals('geography', _GEOGRAPHY_SALES)}""",
)


def _grain(grain: str, view: str) -> str:
    return (
        f"SELECT '{grain}' AS grain, count(*) AS view_rows, CAST(sum(sales) AS DECIMAL(38,4)) AS view_sales, "
        f"CAST(sum(profit) AS DECIMAL(38,4)) AS view_profit FROM ({view}) AS v"
    )


SEMANTIC_RECONCILIATION_SQL = _with(
    _LOADED,
    f"""SELECT g.*, t.fact_sales, t.fact_profit FROM (
    {_grain('monthly', _MONTHLY)} UNION ALL {_grain('customer', _CUSTOMER_SALES)}
    UNION ALL {_grain('product', _PRODUCT_SALES)} UNION ALL {_grain('geography', _GEOGRAPHY_SALES)}
  ) AS g, (SELECT CAST(sum(sales) AS DECIMAL(28,4)) AS fact_sales, CAST(sum(profit) AS DECIMAL(28,4)) AS fact_profit
           FROM fact) AS t""",
)

_MISSING_GEOGRAPHY = f"""(SELECT count(*) FROM typed AS t
    WHERE NOT EXISTS (SELECT 1 FROM dim_geography AS g
      WHERE g.country = t.country AND g.region = t.region AND g.state = t.state
        AND g.city = t.city AND g.postal_code = t.postal_code))"""

MISSING_GEOGRAPHY_MATCHES_SQL = _with(_LOADED, f"SELECT {_MISSING_GEOGRAPHY} AS missing_geography_matches")
RECONCILE_ROW_COUNTS_SQL = _with(
    _LOADED, "SELECT (SELECT count(*) FROM typed) AS staging_rows, (SELECT count(*) FROM fact) AS fact_rows"
)
DIMENSION_COUNTS_SQL = _with(
    _LOADED,
    """SELECT (SELECT count(*) FROM dim_customer) AS customer_count, (SELECT count(*) FROM dim_product) AS product_count,
    (SELECT count(*) FROM dim_geography) AS geography_count, (SELECT count(*) FROM dim_date) AS date_count""",
)
LOAD_VALIDATION_REPORT_SQL = _with(
    _LOADED,
    f"""SELECT (SELECT count(*) FROM typed) AS staging_rows, (SELECT count(*) FROM fact) AS fact_rows,
    (SELECT count(*) FROM dim_customer) AS customer_count, (SELECT count(*) FROM dim_product) AS product_count,
    (SELECT count(*) FROM dim_geography) AS geography_count, (SELECT count(*) FROM dim_date) AS date_count,
    (SELECT min(date_key) FROM dim_date) AS min_date, (SELECT max(date_key) FROM dim_date) AS max_date,
    (SELECT count(*) - count(DISTINCT row_id) FROM fact) AS duplicate_row_ids,
    {_MISSING_GEOGRAPHY} AS missing_geography_matches""",
)
POST_LOAD_TOTALS_SQL = _with(
    _LOADED,
    """SELECT count(*) AS fact_rows, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
    CAST(sum(profit) AS DECIMAL(28,4)) AS total_profit FROM fact""",
)

_DELTA_TYPED = f"delta AS ({_typed_select('store_lines_delta')})"
DUPLICATE_ROW_IDS_SQL = _with(
    _DELTA_TYPED, "SELECT row_id, count(*) AS row_count FROM delta GROUP BY row_id HAVING count(*) > 1"
)
_NOT_LOADED = """SELECT row_id, order_id, order_date, customer_id, product_id, sales, profit FROM delta AS d
  WHERE NOT EXISTS (SELECT 1 FROM fact AS f WHERE f.row_id = d.row_id)"""
ROWS_NOT_LOADED_SQL = _with(_LOADED + ",\n" + _DELTA_TYPED, _NOT_LOADED)
AUDIT_COUNTS_SQL = _with(
    _LOADED + ",\n" + _DELTA_TYPED,
    f"""SELECT (SELECT count(*) FROM (SELECT row_id FROM delta GROUP BY row_id HAVING count(*) > 1) AS r)
      AS duplicate_row_id_count,
    (SELECT count(*) FROM ({_NOT_LOADED}) AS n) AS new_rows_not_loaded_count""",
)

CUSTOMER_KEY_CONFLICTS_SQL = """SELECT customer_id, count(*) AS record_count FROM (
    SELECT DISTINCT customer_id, customer_name, segment FROM store_lines_delta WHERE customer_id IS NOT NULL
  ) AS r GROUP BY customer_id HAVING count(*) > 1"""

NOT_NULL_VIOLATIONS_SQL = """SELECT column_name, null_count FROM (SELECT
    count(*) FILTER (WHERE row_id IS NULL) AS row_id, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date, count(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE sales IS NULL) AS sales, count(*) FILTER (WHERE quantity IS NULL) AS quantity,
    count(*) FILTER (WHERE discount IS NULL) AS discount, count(*) FILTER (WHERE profit IS NULL) AS profit
  FROM store_lines_malformed) UNPIVOT (null_count FOR column_name IN (
    row_id, order_id, order_date, ship_date, customer_id, product_id, sales, quantity, discount, profit))"""

PRODUCT_NAME_VARIANTS_SQL = _with(
    _LOADED,
    """SELECT c.product_id, c.record_count, c.line_count, p.product_name AS chosen_name FROM (
    SELECT product_id, count(*) AS record_count, CAST(sum(line_count) AS BIGINT) AS line_count FROM (
      SELECT product_id, category, sub_category, product_name, count(*) AS line_count
      FROM typed WHERE product_id IS NOT NULL GROUP BY ALL) AS r
    GROUP BY product_id HAVING count(*) > 1) AS c JOIN dim_product AS p USING (product_id)""",
)

GEOGRAPHY_UNIQUE_VIOLATIONS_SQL = _with(
    _LOADED,
    f"""SELECT {_ADDRESS}, 2 AS member_count FROM dim_geography
  WHERE state = 'New York' AND country IS NOT NULL AND region IS NOT NULL AND city IS NOT NULL
    AND postal_code IS NOT NULL""",
).replace("2 AS member_count", "CAST(2 AS BIGINT) AS member_count")

FOREIGN_KEY_ORPHANS_SQL = _with(
    _LOADED, "SELECT row_id, order_date FROM fact WHERE order_date NOT BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'"
)

CSV_SNAPSHOT_INGEST_SQL = "SELECT * FROM store_lines"

NEW_CUSTOMERS_SQL = _with(_REFRESHED, "SELECT * FROM new_customers")
NEW_PRODUCTS_SQL = _with(_REFRESHED, "SELECT * FROM new_products")
NEW_GEOGRAPHIES_SQL = _with(_REFRESHED, "SELECT * FROM new_geographies")
NEW_FACTS_SQL = _with(_REFRESHED, f"SELECT {_FACT_COLUMNS} FROM new_facts")
INCREMENTAL_REFRESH_SQL = _with(_REFRESHED, f"SELECT {_FACT_COLUMNS} FROM fact_after")
HEADLINE_KPIS_AFTER_REFRESH_SQL = _with(_REFRESHED, _headline("fact_after"))
MONTHLY_SALES_AFTER_REFRESH_SQL = _with(_REFRESHED, _monthly("fact_after"))
CUSTOMER_PARETO_AFTER_REFRESH_SQL = _with(
    _REFRESHED, _top_share(_ranked(_customer_sales("fact_after", "customer_after")))
)
POST_REFRESH_AUDIT_SQL = _with(
    _REFRESHED,
    """SELECT (SELECT count(*) FROM (SELECT row_id FROM delta GROUP BY row_id HAVING count(*) > 1) AS r)
      AS duplicate_row_id_count,
    (SELECT count(*) FROM delta AS d WHERE NOT EXISTS (SELECT 1 FROM fact_after AS f WHERE f.row_id = d.row_id))
      AS new_rows_not_loaded_count,
    (SELECT count(*) FROM fact_after) AS fact_rows,
    (SELECT CAST(sum(sales) AS DECIMAL(28,4)) FROM fact_after) AS total_sales,
    (SELECT CAST(sum(profit) AS DECIMAL(28,4)) FROM fact_after) AS total_profit""",
)
REFRESH_REBUILD_PRODUCT_DRIFT_SQL = _with(
    _REFRESHED
    + ",\nboth_exports AS (SELECT * FROM typed UNION ALL SELECT * FROM delta),\n"
    + _products("rebuilt", "both_exports"),
    """SELECT r.product_id, r.product_name AS refreshed_name, b.product_name AS rebuilt_name
  FROM product_after AS r JOIN rebuilt AS b USING (product_id)
  WHERE r.product_name IS DISTINCT FROM b.product_name""",
)

SHIPPING_LEAD_TIMES_SQL = _with(
    _LOADED,
    f"""SELECT d.start_of_month, f.ship_mode, count(*) AS lines,
    {_ratio('sum(f.ship_date - f.order_date)', 'count(f.ship_date - f.order_date)')} AS avg_days,
    CAST(max(f.ship_date - f.order_date) AS INTEGER) AS max_days,
    {_ratio('count(*) FILTER (WHERE f.ship_date - f.order_date <= 3)', 'count(*)')} AS within_target_share
  FROM fact AS f JOIN dim_date AS d ON d.date_key = f.order_date
  GROUP BY d.start_of_month, f.ship_mode""",
)

DISCOUNT_BAND_MARGINS_SQL = _with(
    _LOADED,
    f"""SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.category,
    CASE WHEN f.discount <= 0 THEN 'none' WHEN f.discount <= 0.2 THEN 'up to 20%'
         WHEN f.discount <= 0.5 THEN 'up to 50%' ELSE 'above 50%' END AS discount_band,
    count(*) AS lines, CAST(sum(f.sales) AS DECIMAL(28,4)) AS sales, CAST(sum(f.profit) AS DECIMAL(28,4)) AS profit,
    {_ratio('sum(f.profit)', 'sum(f.sales)')} AS profit_margin
  FROM fact AS f JOIN dim_product AS p ON p.product_id = f.product_id
  GROUP BY ALL""",
)

def _count_row(namespace: str, view: str, source: str) -> str:
    return f"SELECT '{namespace}' AS namespace, '{view}' AS view_name, count(*) AS row_count FROM ({source}) AS v"


PUBLISH_SEMANTIC_VIEWS_SQL = _with(
    _LOADED,
    "\nUNION ALL ".join(
        [
            _count_row("stg", "v1_fact_sales_typed", "SELECT * FROM typed"),
            _count_row("sem", "v_sales_monthly", _MONTHLY),
            _count_row("sem", "v_sales_monthly_yoy", _MONTHLY),
            _count_row("sem", "v_sales_monthly_ma", _MONTHLY),
            _count_row("sem", "v_seasonality_avg_monthly_sales", _seasonality(_MONTHLY)),
            _count_row("sem", "v_customer_sales", _CUSTOMER_SALES),
            _count_row("sem", "v_customer_sales_ranked", _CUSTOMER_SALES),
            _count_row("sem", "v_kpi_top20pct_customers_sales_share", "SELECT 1"),
            _count_row("sem", "v_product_sales", _PRODUCT_SALES),
            _count_row("sem", "v_geography_sales", _GEOGRAPHY_SALES),
            _count_row(
                "sem", "v_dq_duplicate_row_ids", "SELECT row_id FROM typed GROUP BY row_id HAVING count(*) > 1"
            ),
            _count_row(
                "sem",
                "v_dq_new_rows_not_loaded",
                "SELECT * FROM typed AS t WHERE NOT EXISTS (SELECT 1 FROM fact AS f WHERE f.row_id = t.row_id)",
            ),
        ]
    ),
)

# When a column of the malformed export is at fault.
_FAULTS = {
    **{c: f"({c} IS NOT NULL AND t_{c} IS NULL) OR {c} IS NULL" for c in ("ship_date", "sales", "quantity", "discount", "profit")},
    **{c: f"{c} IS NULL" for c in ("order_id", "country", "city", "state", "postal_code", "region", "product_id")},
    "order_date": "t_order_date IS NULL OR t_order_date NOT BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'",
    "row_id": "t_row_id IS NULL OR t_row_id IN (SELECT t_row_id FROM judged GROUP BY t_row_id HAVING count(*) > 1)",
    "customer_id": """customer_id IS NULL OR customer_id IN (
      SELECT customer_id FROM (SELECT DISTINCT customer_id, customer_name, segment FROM judged) AS r
      GROUP BY customer_id HAVING count(*) > 1)""",
}

LOAD_WITH_QUARANTINE_SQL = f"""WITH judged AS (
  SELECT *, {_int('row_id')} AS t_row_id, {_date('order_date')} AS t_order_date, {_date('ship_date')} AS t_ship_date,
    {_dec('sales', 18, 4)} AS t_sales, {_int('quantity')} AS t_quantity, {_dec('discount', 6, 4)} AS t_discount,
    {_dec('profit', 18, 4)} AS t_profit
  FROM store_lines_malformed
), found AS (
  SELECT row_id, list_filter([{", ".join(f"CASE WHEN {_FAULTS[c]} THEN '{c}' END" for c in sorted(_FAULTS))}],
    lambda c: c IS NOT NULL) AS faulty_columns
  FROM judged
)
SELECT row_id, len(faulty_columns) = 0 AS loaded, faulty_columns FROM found"""

CORRECTING_REFRESH_SQL = _with(
    _REFRESHED + ",\n" + _fact("lines", "(SELECT DISTINCT * FROM delta)", "geography_after"),
    f"""SELECT {_FACT_COLUMNS} FROM fact AS f WHERE NOT EXISTS (SELECT 1 FROM lines AS l WHERE l.row_id = f.row_id)
  UNION ALL SELECT {_FACT_COLUMNS} FROM lines""",
)


def _view_row(namespace: str, view: str, source: str, sales: str = "sum(sales)") -> str:
    return (
        f"SELECT '{namespace}' AS namespace, '{view}' AS view_name, count(*) AS row_count, "
        f"CAST({sales} AS DECIMAL(38,4)) AS sales FROM ({source}) AS v"
    )


_MONTHLY_AFTER = _monthly("fact_after")
_CUSTOMERS_AFTER = _customer_sales("fact_after", "customer_after")

PUBLISHED_VIEWS_AFTER_REFRESH_SQL = _with(
    _REFRESHED,
    "\nUNION ALL ".join(
        [
            _view_row("stg", "v1_fact_sales_typed", "SELECT * FROM delta"),
            _view_row("sem", "v_sales_monthly", _MONTHLY_AFTER),
            _view_row("sem", "v_sales_monthly_yoy", _MONTHLY_AFTER),
            _view_row("sem", "v_sales_monthly_ma", _MONTHLY_AFTER),
            _view_row("sem", "v_seasonality_avg_monthly_sales", _seasonality(_MONTHLY_AFTER), "NULL"),
            _view_row("sem", "v_customer_sales", _CUSTOMERS_AFTER),
            _view_row("sem", "v_customer_sales_ranked", _CUSTOMERS_AFTER),
            _view_row("sem", "v_kpi_top20pct_customers_sales_share", "SELECT 1", "NULL"),
            _view_row("sem", "v_product_sales", "SELECT product_id, sum(sales) AS sales FROM fact_after GROUP BY ALL"),
            _view_row("sem", "v_geography_sales", "SELECT geography_id, sum(sales) AS sales FROM fact_after GROUP BY ALL"),
            _view_row("sem", "v_dq_duplicate_row_ids", "SELECT row_id FROM delta GROUP BY row_id HAVING count(*) > 1", "NULL"),
            _view_row(
                "sem",
                "v_dq_new_rows_not_loaded",
                "SELECT * FROM delta AS d WHERE NOT EXISTS (SELECT 1 FROM fact_after AS f WHERE f.row_id = d.row_id)",
            ),
        ]
    ),
)

SALES_DRILLDOWN_SQL = _with(
    _LOADED,
    f"""SELECT year, start_of_month, category, sub_category, region, state,
    CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit,
    CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, {_ratio('sum(profit)', 'sum(sales)')} AS profit_margin
  FROM (
    SELECT f.*, CAST(year(f.order_date) AS INTEGER) AS year, CAST(date_trunc('month', f.order_date) AS DATE) AS start_of_month,
      p.category, p.sub_category, g.region, g.state
    FROM fact AS f JOIN dim_product AS p USING (product_id) JOIN dim_geography AS g USING (geography_id)
  ) AS l
  GROUP BY ROLLUP (year, start_of_month), ROLLUP (category, sub_category), ROLLUP (region, state)""",
)

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(
    _LOADED
    + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM fact),
held AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)""",
    """SELECT product_a, product_b, orders_together, ha.orders AS orders_a, hb.orders AS orders_b,
    CAST(orders_together AS DOUBLE) / ha.orders AS confidence_a_b, CAST(orders_together AS DOUBLE) / hb.orders AS confidence_b_a,
    CAST(orders_together * (SELECT count(DISTINCT order_id) FROM fact) AS DOUBLE) / (ha.orders * hb.orders) AS lift
  FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
  ) AS pairs JOIN held AS ha ON ha.product_id = product_a JOIN held AS hb ON hb.product_id = product_b""",
)


def _net_sales(grain: str, members: dict[str, str]) -> str:
    columns = ("start_of_month", "customer_id", "product_id", *_ADDRESS_PARTS)
    listed = ", ".join(f"CAST({members.get(c, 'NULL')} AS {'DATE' if c == 'start_of_month' else 'VARCHAR'}) AS {c}" for c in columns)
    return f"""SELECT '{grain}' AS grain, {listed},
    CAST(sum(l.sales) AS DECIMAL(28,4)) AS sales, CAST(coalesce(sum(r.refunds), 0) AS DECIMAL(28,4)) AS refunds,
    CAST(sum(l.sales) - coalesce(sum(r.refunds), 0) AS DECIMAL(28,4)) AS net_sales,
    CAST(sum(l.quantity) AS BIGINT) AS quantity, CAST(coalesce(sum(r.quantity), 0) AS BIGINT) AS returned_quantity
  FROM fact AS l JOIN dim_geography AS g USING (geography_id) LEFT JOIN returned AS r ON r.row_id = l.row_id
  GROUP BY {", ".join(members.values())}"""


NET_SALES_VIEWS_SQL = _with(
    _LOADED
    + f""",
returned AS (
  SELECT {_int('row_id')} AS row_id, sum({_dec('refund', 18, 4)}) AS refunds, sum({_int('quantity')}) AS quantity
  FROM store_returns GROUP BY 1
)""",
    "\nUNION ALL ".join(
        [
            _net_sales("month", {"start_of_month": "date_trunc('month', l.order_date)"}),
            _net_sales("customer", {"customer_id": "l.customer_id"}),
            _net_sales("product", {"product_id": "l.product_id"}),
            _net_sales("geography", {c: f"g.{c}" for c in _ADDRESS_PARTS}),
        ]
    ),
)

CUSTOMER_HISTORY_SQL = f"""WITH both_exports AS (
  SELECT 1 AS age, * FROM ({_typed_select('store_lines')}) AS a
  UNION ALL SELECT 0 AS age, * FROM ({_typed_select('store_lines_delta')}) AS b
), days AS (
  SELECT customer_id, order_date, customer_name, segment FROM both_exports WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_date
    ORDER BY age, customer_name NULLS LAST, segment NULLS LAST) = 1
), marked AS (
  SELECT *, (customer_name, segment) IS DISTINCT FROM lag((customer_name, segment)) OVER w AS starts
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY customer_id ORDER BY order_date) AS period FROM marked
), periods AS (
  SELECT customer_id, period, min(order_date) AS valid_from FROM numbered GROUP BY ALL
), lines AS (SELECT DISTINCT row_id, customer_id, order_date FROM both_exports)
SELECT l.row_id, l.customer_id, l.order_date, n.customer_name, n.segment, p.valid_from,
  CAST(q.valid_from - 1 AS DATE) AS valid_to
FROM lines AS l LEFT JOIN numbered AS n USING (customer_id, order_date) LEFT JOIN periods AS p USING (customer_id, period)
LEFT JOIN periods AS q ON q.customer_id = p.customer_id AND q.period = p.period + 1"""

_RAW_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
)


def _compared(column: str) -> str:
    return f"""SELECT '{column}' AS column_name,
    CAST(coalesce(sum(o) FILTER (v IS NULL), 0) AS BIGINT) AS old_nulls, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS new_nulls,
    count(v) FILTER (o > 0) AS old_values, count(v) FILTER (n > 0) AS new_values, count(v) FILTER (o = 0) AS unseen_values,
    CAST(coalesce(sum(n) FILTER (v IS NOT NULL AND o = 0), 0) AS BIGINT) AS unseen_rows,
    sum(abs(o / (SELECT count(*) FROM store_lines) - n / (SELECT count(*) FROM store_lines_delta))) / 2 AS share_distance
  FROM (
    SELECT v, sum(o) AS o, sum(n) AS n FROM (
      SELECT {column} AS v, 1 AS o, 0 AS n FROM store_lines UNION ALL SELECT {column}, 0, 1 FROM store_lines_delta
    ) AS e GROUP BY v
  ) AS c"""


EXPORT_COMPARISON_SQL = "\nUNION ALL ".join(_compared(c) for c in _RAW_COLUMNS)

EVENT_SESSIONS_SQL = """WITH placed AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM (SELECT DISTINCT event_id, ts, user_id, event_type, value, props FROM events) AS e
  WHERE ts IS NOT NULL AND user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM placed
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM numbered GROUP BY user_id, visit"""

# A second refresh with the same export appends nothing to any table.
REFRESH_REPLAY_SQL = """SELECT table_name, CAST(0 AS BIGINT) AS rows_added
  FROM (VALUES ('dim_customer'), ('dim_product'), ('dim_geography'), ('dim_date'), ('fact_sales')) AS t(table_name)"""

# Jobs whose result equals one of the statements above.
STREAMING_FACT_APPEND_SQL = NEW_FACTS_SQL
STREAMING_MONTHLY_SALES_SQL = SALES_MONTHLY_SQL
STREAMING_DUPLICATE_ROW_IDS_SQL = DUPLICATE_ROW_IDS_SQL
REFRESH_RESTART_SQL = INCREMENTAL_REFRESH_SQL


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement, for every job with an exact expected result."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
