"""The transactions-from-orders rules stated in SQL (DuckDB dialect).

These statements say what the order-table jobs return, directly on the flat
``orders``, ``lineitem`` and ``part`` tables (views named after them), with
no JSON in between; tests compare the jobs, which do go through JSON
documents and the feed operators, with them.
"""

# Every line item with a part row and an order, numbered within its order
# by line number, part key and quantity (missing values last).
ORDER_LINES = """
  SELECT l_orderkey AS seq,
         CAST(row_number() OVER (PARTITION BY l_orderkey
              ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST, l_quantity NULLS LAST) - 1 AS INTEGER) AS pos,
         p_name AS name,
         CAST(trunc(l_quantity) AS BIGINT) * CAST(floor(p_retailprice) AS BIGINT) AS line_total,
         l_quantity, p_retailprice
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE l_orderkey IN (SELECT o_orderkey FROM orders)
"""

# Line items of orders where no item lacks a name, quantity or price.
VALID_ORDER_LINES = f"""
  WITH l AS ({ORDER_LINES}),
  bad AS (SELECT DISTINCT seq FROM l WHERE name IS NULL OR l_quantity IS NULL OR p_retailprice IS NULL)
  SELECT seq, pos, name, line_total FROM l WHERE seq NOT IN (SELECT seq FROM bad)
"""

BUYERS = "SELECT o_orderkey AS seq, CASE WHEN o_custkey % 2 = 0 THEN 'F' ELSE 'M' END AS sex FROM orders"

QUERIES = {
    "line_totals_from_orders": VALID_ORDER_LINES,
    "running_revenue_from_orders": f"""
WITH lines AS ({VALID_ORDER_LINES})
SELECT seq, pos, name, line_total,
       CASE WHEN row_number() OVER w = 1 THEN name ELSE 'Sum' END AS label,
       CAST(sum(line_total) OVER w AS BIGINT) AS total
FROM lines
WINDOW w AS (PARTITION BY name ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""",
    "latest_revenue_from_orders": f"""
WITH lines AS ({VALID_ORDER_LINES})
SELECT name, CAST(sum(line_total) AS BIGINT) AS total, count(*) AS updates, max(seq) AS last_seq
FROM lines GROUP BY name
""",
    "price_documents_from_orders": f"""
WITH lines AS ({VALID_ORDER_LINES}),
r AS (SELECT seq, pos, CAST(sum(line_total) OVER w AS BIGINT) AS total FROM lines
      WINDOW w AS (PARTITION BY name ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.seq, r.pos, CAST(r.total AS VARCHAR) AS price, strftime(o.o_orderdate, '%Y-%m-%d %H:%M:%S') AS date
FROM r JOIN orders o ON o.o_orderkey = r.seq
""",
    "running_buyer_counts_from_orders": f"""
SELECT seq, sex, CAST(row_number() OVER (PARTITION BY sex ORDER BY seq) AS BIGINT) AS n FROM ({BUYERS})
""",
    "latest_buyer_counts_from_orders": f"""
SELECT sex, count(*) AS n, max(seq) AS last_seq FROM ({BUYERS}) GROUP BY sex
""",
}
