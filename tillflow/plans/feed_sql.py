"""The feed reading rules stated in SQL (DuckDB dialect), over the flat tables.

These statements say what the feed jobs return, record by record, with the
database's own JSON functions instead of Spark's; tests compare the jobs
with them.  Tables are views named after the tables (``feed_events``,
``resume_state``).
"""

# A numeric string: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, optional surrounding white space.
_NUMERIC = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _number(e: str, field: str) -> str:
    """SQL for a product field read as a double under the 32-bit rule."""
    kind = f"json_type({e}, '$.{field}')"
    text = f"({e} ->> '$.{field}')"
    d = (
        f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_matches({text}, {_NUMERIC}) THEN TRY_CAST({text} AS DOUBLE) END"
    )
    return f"CASE WHEN ({d}) > -2147483649 AND ({d}) < 2147483648 THEN CAST(trunc({d}) AS BIGINT) END"


RECORDS = """
  SELECT DISTINCT seq, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM feed_events
"""

ELEMENTS = f"""
  SELECT seq, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS e
  FROM (SELECT seq, json_extract(value, '$.products[*]') AS arr
        FROM ({RECORDS}) r
        WHERE CASE WHEN is_object THEN json_type(value, '$.products') = 'ARRAY' ELSE false END)
"""

ITEMS = f"""
  SELECT seq, pos,
         CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
         CASE WHEN json_type(e) = 'OBJECT' THEN {_number('e', 'amount')} END AS amount,
         CASE WHEN json_type(e) = 'OBJECT' THEN {_number('e', 'pricePerUnit')} END AS price
  FROM ({ELEMENTS})
"""

PRICE_VALID = f"""
  SELECT r.seq,
         CASE WHEN r.is_object THEN coalesce(json_type(r.value, '$.products') = 'ARRAY', false) ELSE false END
           AND coalesce(bool_and(CASE WHEN i.seq IS NOT NULL
                                      THEN i.name IS NOT NULL AND i.amount IS NOT NULL AND i.price IS NOT NULL END),
                        true)
           AS valid,
         count(i.pos) AS n
  FROM ({RECORDS}) r LEFT JOIN ({ITEMS}) i ON i.seq = r.seq
  GROUP BY r.seq, r.value, r.is_object
"""

LINES = f"""
  SELECT i.seq, i.pos, i.name, i.amount * i.price AS line_total
  FROM ({ITEMS}) i JOIN ({PRICE_VALID}) v ON v.seq = i.seq
  WHERE v.valid
"""

BUYERS = f"""
  SELECT seq, value ->> '$.client.sex' AS sex
  FROM ({RECORDS})
  WHERE CASE WHEN is_object
             THEN coalesce(json_type(value, '$.client') = 'OBJECT' AND json_type(value, '$.client.sex') = 'VARCHAR',
                           false)
             ELSE false END
"""

RUNNING_REVENUE = f"""
  SELECT seq, pos, name, line_total,
         CASE WHEN row_number() OVER w = 1 THEN name ELSE 'Sum' END AS label,
         CAST(sum(line_total) OVER w AS BIGINT) AS total
  FROM ({LINES})
  WINDOW w AS (PARTITION BY name ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_BUYER_COUNTS = f"""
  SELECT seq, sex, CAST(row_number() OVER (PARTITION BY sex ORDER BY seq) AS BIGINT) AS n FROM ({BUYERS})
"""

LATEST_REVENUE = f"""
  SELECT name, CAST(sum(line_total) AS BIGINT) AS total, count(*) AS updates, max(seq) AS last_seq
  FROM ({LINES}) GROUP BY name
"""

QUERIES = {
    "line_totals": LINES,
    "running_revenue": RUNNING_REVENUE,
    "running_buyer_counts": RUNNING_BUYER_COUNTS,
    "buyer_sex_rows": f"SELECT seq, sex, 1 AS one FROM ({BUYERS})",
    "latest_revenue_per_product": LATEST_REVENUE,
    "latest_buyer_counts": f"SELECT sex, count(*) AS n, max(seq) AS last_seq FROM ({BUYERS}) GROUP BY sex",
    "top_products_by_revenue": f"""
  SELECT CAST(row_number() OVER (ORDER BY total DESC, name COLLATE "binary") AS INTEGER) AS rank, name, total
  FROM ({LATEST_REVENUE}) ORDER BY total DESC, name COLLATE "binary" LIMIT 20
""",
    "explode_products": f"""
  SELECT seq, pos, name, CAST(amount AS INTEGER) AS amount, CAST(price AS INTEGER) AS price_per_unit FROM ({ITEMS})
""",
    "basket_size_distribution": f"""
  SELECT CAST(json_array_length(value, '$.products') AS INTEGER) AS n_products, count(*) AS transactions
  FROM ({RECORDS}) WHERE CASE WHEN is_object THEN json_type(value, '$.products') = 'ARRAY' ELSE false END
  GROUP BY 1
""",
    "running_revenue_int32_wrap": f"""
  SELECT seq, pos, name,
         CAST(((line_total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
           AS line_total, label,
         CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS total
  FROM ({RUNNING_REVENUE})
""",
    "feed_validation_summary": f"""
  WITH e AS (SELECT DISTINCT seq, endpoint_id FROM feed_events),
       b AS ({BUYERS}), r AS ({RECORDS})
  SELECT e.endpoint_id, count(*) AS records,
         CAST(sum(CASE WHEN p.valid THEN 1 ELSE 0 END) AS BIGINT) AS price_valid,
         CAST(sum(CASE WHEN b.seq IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS buyers_valid,
         CAST(sum(CASE WHEN r.is_object THEN 0 ELSE 1 END) AS BIGINT) AS not_object
  FROM e JOIN ({PRICE_VALID}) p ON p.seq = e.seq JOIN r ON r.seq = e.seq LEFT JOIN b ON b.seq = e.seq
  GROUP BY e.endpoint_id
""",
    "quarantine_bad_records": f"""
  WITH f AS (SELECT DISTINCT seq, ts, endpoint_id, value FROM feed_events), b AS ({BUYERS})
  SELECT f.seq, f.ts, f.endpoint_id, f.value, p.valid AS price_ok, b.seq IS NOT NULL AS buyers_ok
  FROM f JOIN ({PRICE_VALID}) p ON p.seq = f.seq LEFT JOIN b ON b.seq = f.seq
  WHERE NOT (p.valid AND b.seq IS NOT NULL)
""",
    "compact_landing_table": "SELECT DISTINCT seq, ts, endpoint_id, value FROM feed_events",
    "resume_buyer_counts": f"""
  WITH s AS (SELECT DISTINCT key, total, through_seq FROM resume_state WHERE branch = 'buyers'),
       t AS (SELECT max(through_seq) AS through FROM s),
       n AS (SELECT b.* FROM ({BUYERS}) b, t WHERE t.through IS NULL OR b.seq > t.through)
  SELECT n.seq, n.sex, CAST(coalesce(s.total, 0) + row_number() OVER (PARTITION BY n.sex ORDER BY n.seq) AS BIGINT)
         AS n
  FROM n LEFT JOIN s ON s.key = n.sex
""",
    "resume_running_revenue": f"""
  WITH s AS (SELECT DISTINCT key, total, rows_seen, through_seq FROM resume_state WHERE branch = 'revenue'),
       t AS (SELECT max(through_seq) AS through FROM s),
       l AS (SELECT l.* FROM ({LINES}) l, t WHERE t.through IS NULL OR l.seq > t.through)
  SELECT l.seq, l.pos, l.name, l.line_total,
         CASE WHEN coalesce(s.rows_seen, 0) + row_number() OVER w = 1 THEN l.name ELSE 'Sum' END AS label,
         CAST(coalesce(s.total, 0) + sum(l.line_total) OVER w AS BIGINT) AS total
  FROM l LEFT JOIN s ON s.key = l.name
  WINDOW w AS (PARTITION BY l.name ORDER BY l.seq, l.pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""",
}

LATEST_BUYERS = f"SELECT sex, count(*) AS n, max(seq) AS last_seq FROM ({BUYERS}) GROUP BY sex"

UPDATES = f"""
  SELECT 'price' AS branch, seq, pos, label, total AS value FROM ({RUNNING_REVENUE})
  UNION ALL
  SELECT 'buyers' AS branch, seq, CAST(NULL AS INTEGER) AS pos, sex AS label, n AS value FROM ({RUNNING_BUYER_COUNTS})
"""

CONSOLE_LINES = f"""
  SELECT branch, seq, pos, '(' || label || ',' || CAST(value AS VARCHAR) || ')' AS line FROM ({UPDATES})
"""

PRICE_DOCUMENTS = f"""
  WITH t AS (SELECT DISTINCT seq, ts FROM feed_events),
  d AS (SELECT r.seq, r.pos, CAST(r.total AS VARCHAR) AS price,
               strftime(timezone('UTC', t.ts), '%Y-%m-%d %H:%M:%S') AS date
        FROM ({RUNNING_REVENUE}) r JOIN t ON t.seq = r.seq)
  SELECT seq, pos, price, date FROM d
"""


def _demo_draw(seed: int, field: str) -> str:
    return f"CAST('0x' || substr(md5('{seed}:' || CAST(seq AS VARCHAR) || ':{field}'), 1, 8) AS BIGINT)"


def demo_queries(seed: int) -> dict[str, str]:
    """Running aggregates over the seeded demo feed (one product named
    ``string`` per transaction)."""
    demo = f"""
  SELECT seq, CASE WHEN {_demo_draw(seed, 'sex')} % 2 = 0 THEN 'F' ELSE 'M' END AS sex,
         1 + {_demo_draw(seed, 'pricePerUnit')} % 700 AS price, 1 + {_demo_draw(seed, 'amount')} % 10 AS amount
  FROM (SELECT DISTINCT seq FROM feed_events)
"""
    return {
        "demo_feed_buyer_counts": f"""
  SELECT seq, sex, CAST(row_number() OVER (PARTITION BY sex ORDER BY seq) AS BIGINT) AS n FROM ({demo})
""",
        "demo_feed_running_revenue": f"""
  SELECT seq, CAST(0 AS INTEGER) AS pos, 'string' AS name, CAST(amount * price AS BIGINT) AS line_total,
         CASE WHEN row_number() OVER w = 1 THEN 'string' ELSE 'Sum' END AS label,
         CAST(sum(amount * price) OVER w AS BIGINT) AS total
  FROM ({demo})
  WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""",
    }


QUERIES.update({
    "stream_running_revenue": RUNNING_REVENUE,
    "stream_running_buyer_counts": RUNNING_BUYER_COUNTS,
    "stream_latest_revenue": LATEST_REVENUE,
    "stream_latest_buyer_counts": LATEST_BUYERS,
    "stream_quarantine_bad_records": QUERIES["quarantine_bad_records"],
    "console_updates": CONSOLE_LINES,
    "stream_console_updates": CONSOLE_LINES,
    "feed_job_end_to_end": UPDATES,
    "index_price_updates": PRICE_DOCUMENTS,
    "stream_index_price_updates": PRICE_DOCUMENTS,
    "price_documents": f"""
  SELECT seq, pos, price, date, CAST(json_object('price', price, 'date', date) AS VARCHAR) AS doc
  FROM ({PRICE_DOCUMENTS})
""",
})
