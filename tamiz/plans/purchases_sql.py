"""Reference SQL (DuckDB) stating what the purchase jobs return."""

from __future__ import annotations

from tamiz.plans import purchases as P
from tamiz.plans.sqltext import long_text

PURCHASE_TEXT = ["gender", "item_purchased", "category", "location", "size", "color", "season",
                 "subscription_status", "shipping_type", "discount_applied", "promo_code_used",
                 "payment_method", "frequency_of_purchases"]
PURCHASE_NUMERIC = ["customer_id", "age", "purchase_amount_usd", "review_rating",
                    "previous_purchases"]

COLUMNS_EQUAL_SQL = """
SELECT count(*) FILTER (WHERE NOT coalesce(discount_applied = promo_code_used, false)) = 0 AS all_equal,
  count(*) FILTER (WHERE NOT coalesce(discount_applied = promo_code_used, false)) AS mismatches
FROM purchases
"""

DESCRIBE_ALL_SQL = f"""
WITH long AS ({long_text('purchases', PURCHASE_TEXT)}),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counts)
SELECT column_name, sum(n) AS count, count(*) AS unique, max(value) FILTER (WHERE rk = 1) AS top,
  max(n) FILTER (WHERE rk = 1) AS freq, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std,
  CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median,
  CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max
FROM ranked GROUP BY column_name
UNION ALL """ + " UNION ALL ".join(
    f"SELECT '{c}', count({c}), NULL, NULL, NULL, avg({c}), stddev_samp({c}), CAST(min({c}) AS DOUBLE), "
    f"quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), CAST(max({c}) AS DOUBLE) "
    f"FROM purchases" for c in PURCHASE_NUMERIC)

_FREQ = " ".join(f"WHEN '{k}' THEN {v}" for k, v in P.FREQUENCY_DAYS.items())
PREPARATION_SQL = f"""
WITH med AS (SELECT category, median(review_rating) AS m FROM purchases
             WHERE category IS NOT NULL GROUP BY category),
e AS (SELECT quantile_cont(age, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM purchases)
SELECT customer_id, age, gender, item_purchased, p.category, purchase_amount_usd AS purchase_amount,
  location, size, color, season, coalesce(review_rating, med.m) AS review_rating,
  subscription_status, shipping_type, discount_applied, previous_purchases, payment_method,
  frequency_of_purchases,
  CASE WHEN age >= q[1] AND age <= q[2] THEN '{P.AGE_GROUPS[0]}' WHEN age > q[2] AND age <= q[3] THEN '{P.AGE_GROUPS[1]}'
       WHEN age > q[3] AND age <= q[4] THEN '{P.AGE_GROUPS[2]}' WHEN age > q[4] AND age <= q[5] THEN '{P.AGE_GROUPS[3]}' END AS age_group,
  CAST(CASE frequency_of_purchases {_FREQ} END AS INTEGER) AS purchase_frequency_days
FROM purchases p LEFT JOIN med ON p.category = med.category, e
"""

YEARLY_SPEND_SQL = f"""
WITH p AS ({PREPARATION_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS grouping, {c} AS group_value, purchase_amount * 365.0 / purchase_frequency_days AS spend, review_rating FROM p" for c in P.GROUPINGS)})
SELECT grouping, group_value, count(*) AS customers, count(spend) AS known_customers, sum(spend) AS yearly_spend,
  avg(spend) AS mean_yearly_spend,
  sum(spend) / (SELECT sum(purchase_amount * 365.0 / purchase_frequency_days) FROM p) AS spend_share,
  avg(review_rating) AS mean_rating
FROM long GROUP BY grouping, group_value
"""
