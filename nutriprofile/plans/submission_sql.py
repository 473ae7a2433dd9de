"""SQL statements of what the submission reports return, over the ``submissions`` table."""

SUBMISSION_LATENESS_REPORT_SQL = """
WITH first AS (
  SELECT event_id, source, event_time, received_at, deliveries
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, source, event_time NULLS FIRST) AS rn,
           COUNT(*) OVER (PARTITION BY event_id) AS deliveries
    FROM submissions)
  WHERE rn = 1
)
SELECT source, CAST(received_at AS DATE) AS day,
       COUNT(*) AS events,
       CAST(SUM(deliveries - 1) AS BIGINT) AS redeliveries,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS untimed,
       COUNT(*) FILTER (WHERE event_time > received_at) AS future,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > CAST(172800000000 AS BIGINT)) AS late,
       MAX(CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM first
GROUP BY source, day
"""


def _member(key: str) -> str:
    return f"'$.\"{key}\"'"


def _feature(key: str, name: str) -> str:
    p = _member(key)
    s = f"json_extract_string(payload, {p})"
    number = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    special = r"'[+-]?(NaN|Infinity)'"
    return f"""CASE WHEN json_type(payload, {p}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE)
            WHEN json_type(payload, {p}) = 'VARCHAR'
                 AND (regexp_full_match({s}, {number}) OR regexp_full_match({s}, {special}))
            THEN CAST({s} AS DOUBLE) END AS {name}"""


_ID = _member("id")

CONFORM_SUBMISSIONS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS root FROM submissions
), o AS (SELECT * FROM s WHERE root = 'OBJECT')
SELECT event_id, received_at, event_time, source,
  CASE WHEN json_type(payload, {_ID}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(payload, {_ID}) AS BIGINT)
       WHEN json_type(payload, {_ID}) = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, {_ID}), '[0-9]+')
       THEN TRY_CAST(json_extract_string(payload, {_ID}) AS BIGINT) END AS id,
  CASE WHEN json_type(payload, {_member("product_name")}) = 'VARCHAR'
       THEN json_extract_string(payload, {_member("product_name")}) END AS product_name,
  CASE WHEN json_type(payload, {_member("brands")}) = 'VARCHAR'
       THEN json_extract_string(payload, {_member("brands")}) END AS brands,
  {_feature("energy-kcal_100g", "energy_kcal_100g")},
  {_feature("fat_100g", "fat_100g")},
  {_feature("proteins_100g", "proteins_100g")},
  {_feature("carbohydrates_100g", "carbohydrates_100g")}
FROM o
"""

# Each event's earliest JSON-object delivery, conformed and scored with the saved model.
SCORE_NEW_RECORDS_SQL = f"""
WITH c AS ({CONFORM_SUBMISSIONS_SQL.replace("SELECT event_id, received_at, event_time, source,", "SELECT event_id, received_at, payload,", 1)}
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, payload) AS rn FROM c
  ) WHERE rn = 1
), f AS (
  SELECT event_id, id,
    [{", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END" for c in ("energy_kcal_100g", "fat_100g", "proteins_100g", "carbohydrates_100g"))}] AS features
  FROM first
), z AS (
  SELECT *, features[1] / 230.0 AS z0, features[2] / 18.0 AS z1, features[3] / 8.0 AS z2, features[4] / 25.0 AS z3 FROM f
), d AS (
  SELECT *,
    (z0-0.15)*(z0-0.15)+(z1-0.02)*(z1-0.02)+(z2-0.05)*(z2-0.05)+(z3-0.3)*(z3-0.3) AS d0,
    (z0-1.5)*(z0-1.5)+(z1-0.2)*(z1-0.2)+(z2-1.4)*(z2-1.4)+(z3-2.4)*(z3-2.4) AS d1,
    (z0-1.1)*(z0-1.1)+(z1-0.8)*(z1-0.8)+(z2-2.4)*(z2-2.4)+(z3-0.05)*(z3-0.05) AS d2,
    (z0-2.3)*(z0-2.3)+(z1-1.5)*(z1-1.5)+(z2-0.75)*(z2-0.75)+(z3-2.0)*(z3-2.0) AS d3,
    (z0-3.8)*(z0-3.8)+(z1-5.4)*(z1-5.4)+(z2-0.0)*(z2-0.0)+(z3-0.0)*(z3-0.0) AS d4
  FROM z
)
SELECT event_id, id, features,
  CASE WHEN id IS NULL OR isinf(features[1]) OR isinf(features[2]) OR isinf(features[3]) OR isinf(features[4]) THEN NULL
       ELSE CAST(CASE least(d0, d1, d2, d3, d4) WHEN d0 THEN 0 WHEN d1 THEN 1 WHEN d2 THEN 2 WHEN d3 THEN 3 ELSE 4 END AS INTEGER)
  END AS prediction
FROM d
"""
