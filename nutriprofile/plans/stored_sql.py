"""SQL statements of what the stored-prediction reports return.

They read ``products`` and ``stored_predictions``; the current version of a
product is the one ``DEDUPE_PRODUCTS_SQL`` selects.
"""

from nutriprofile.plans.product_sql import DEDUPE_PRODUCTS_SQL, _fill, _vector_text

_CURRENT = f"WITH cur AS ({DEDUPE_PRODUCTS_SQL})\n"

BRAND_CLUSTER_MIX_SQL = _CURRENT + r"""
, j AS (
  SELECT NULLIF(lower(regexp_replace(split_part(c.brands, ',', 1), '^\s+|\s+$', '', 'g')), '') AS brand,
         s.prediction
  FROM cur c JOIN stored_predictions s USING (id)
), g AS (SELECT brand, prediction, COUNT(*) AS products FROM j GROUP BY brand, prediction)
SELECT brand, prediction, products, products / SUM(products) OVER (PARTITION BY brand) AS share FROM g
"""

CATEGORY_CLUSTER_MIX_SQL = _CURRENT + r"""
, t AS (
  SELECT DISTINCT c.id, s.prediction,
         lower(regexp_replace(unnest(string_split(c.categories, ',')), '^\s+|\s+$', '', 'g')) AS tag
  FROM cur c JOIN stored_predictions s USING (id)
  WHERE c.categories IS NOT NULL
), g AS (SELECT tag, prediction, COUNT(*) AS products FROM t WHERE tag <> '' GROUP BY tag, prediction)
SELECT tag, prediction, products, products / SUM(products) OVER (PARTITION BY tag) AS share FROM g
"""

NUTRISCORE_CLUSTER_MIX_SQL = _CURRENT + """
, g AS (
  SELECT c.nutriscore_grade, s.prediction, COUNT(*) AS products
  FROM cur c JOIN stored_predictions s USING (id) GROUP BY c.nutriscore_grade, s.prediction
)
SELECT nutriscore_grade, prediction, products,
       products / SUM(products) OVER (PARTITION BY nutriscore_grade) AS share
FROM g
"""

_F = ["energy_kcal_100g", "fat_100g", "proteins_100g", "carbohydrates_100g"]

REASSIGNMENT_MATRIX_SQL = _CURRENT + f"""
, used AS (
  SELECT id, {", ".join(f"{_fill(c)} AS x{i}" for i, c in enumerate(_F))}
  FROM cur WHERE NOT ({" OR ".join(f"isinf(COALESCE({c}, 0))" for c in _F)})
), dev AS (
  SELECT {", ".join(f"COALESCE(stddev_samp(x{i}), 0) AS s{i}" for i in range(4))} FROM used
), z AS (
  SELECT id, {", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE x{i} / s{i} END AS z{i}" for i in range(4))}
  FROM used, dev
), d AS (
  SELECT id,
    (z0-0.15)*(z0-0.15)+(z1-0.02)*(z1-0.02)+(z2-0.05)*(z2-0.05)+(z3-0.3)*(z3-0.3) AS d0,
    (z0-1.5)*(z0-1.5)+(z1-0.2)*(z1-0.2)+(z2-1.4)*(z2-1.4)+(z3-2.4)*(z3-2.4) AS d1,
    (z0-1.1)*(z0-1.1)+(z1-0.8)*(z1-0.8)+(z2-2.4)*(z2-2.4)+(z3-0.05)*(z3-0.05) AS d2,
    (z0-2.3)*(z0-2.3)+(z1-1.5)*(z1-1.5)+(z2-0.75)*(z2-0.75)+(z3-2.0)*(z3-2.0) AS d3,
    (z0-3.8)*(z0-3.8)+(z1-5.4)*(z1-5.4)+(z2-0.0)*(z2-0.0)+(z3-0.0)*(z3-0.0) AS d4
  FROM z
), n AS (
  SELECT id, CASE least(d0, d1, d2, d3, d4) WHEN d0 THEN 0 WHEN d1 THEN 1 WHEN d2 THEN 2 WHEN d3 THEN 3 ELSE 4 END
         AS new_prediction
  FROM d
)
SELECT s.prediction AS old_prediction, CAST(n.new_prediction AS INTEGER) AS new_prediction, COUNT(*) AS products
FROM n JOIN stored_predictions s USING (id)
GROUP BY s.prediction, n.new_prediction
"""

CHANGED_SINCE_LAST_RUN_SQL = _CURRENT + f"""
, c AS (SELECT id, {_vector_text([_fill(x) for x in _F])} AS text FROM cur)
SELECT COALESCE(c.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'new' WHEN c.id IS NULL THEN 'gone' ELSE 'changed' END AS status
FROM c FULL OUTER JOIN stored_predictions s ON c.id = s.id
WHERE s.id IS NULL OR c.id IS NULL OR c.text IS DISTINCT FROM s.features
"""

READ_STORED_PREDICTIONS_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(features AS VARCHAR) AS features, CAST(prediction AS INTEGER) AS prediction,
       timestamp
FROM stored_predictions
"""

_NUM = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)(E[+-]?[0-9]+)?)"
_DENSE = rf"\[{_NUM},{_NUM},{_NUM},{_NUM}\]"
_SPARSE = rf"\(4,\[([0-9]+(,[0-9]+)*)?\],\[({_NUM}(,{_NUM})*)?\]\)"

# Stored rows with their vector text decoded into a list of four doubles (NULL when malformed).
_DECODED = rf"""
WITH raw AS (
  SELECT id, features AS text, prediction, timestamp,
         regexp_full_match(COALESCE(features, ''), '{_DENSE}') AS dense,
         regexp_full_match(COALESCE(features, ''), '{_SPARSE}') AS sparse
  FROM stored_predictions
), parts AS (
  SELECT *,
    CASE WHEN sparse THEN regexp_extract(text, '^\(4,\[([^\]]*)\]', 1) END AS idx_text,
    CASE WHEN sparse THEN regexp_extract(text, '\],\[([^\]]*)\]\)$', 1) END AS val_text
  FROM raw
), lists AS (
  SELECT *,
    CASE WHEN idx_text = '' THEN []::INTEGER[] ELSE list_transform(string_split(idx_text, ','), lambda x: TRY_CAST(x AS INTEGER)) END AS idx,
    CASE WHEN val_text = '' THEN []::DOUBLE[] ELSE list_transform(string_split(val_text, ','), lambda x: CAST(x AS DOUBLE)) END AS vals
  FROM parts
), decoded AS (
  SELECT id, text, prediction, timestamp,
    CASE
      WHEN dense THEN list_transform(string_split(text[2:length(text) - 1], ','), lambda x: CAST(x AS DOUBLE))
      WHEN sparse AND len(idx) = len(vals) AND list_sort(list_distinct(idx)) = idx AND COALESCE(list_max(idx), 0) < 4
      THEN [COALESCE(vals[list_position(idx, 0)], 0.0), COALESCE(vals[list_position(idx, 1)], 0.0),
            COALESCE(vals[list_position(idx, 2)], 0.0), COALESCE(vals[list_position(idx, 3)], 0.0)]
    END AS v
  FROM lists
)
"""

DECODE_FEATURE_TEXT_SQL = _DECODED + "SELECT id, v AS features, v IS NOT NULL AS valid FROM decoded"

STORED_CLUSTER_PROFILES_SQL = _DECODED + """
SELECT prediction, COUNT(*) AS products, AVG(v[1]) AS avg_energy_kcal, AVG(v[2]) AS avg_fat,
       AVG(v[3]) AS avg_proteins, AVG(v[4]) AS avg_carbohydrates, MAX(timestamp) AS last_written
FROM decoded WHERE v IS NOT NULL AND prediction IS NOT NULL
GROUP BY prediction
"""


def pairwise_silhouette(points: str) -> str:
    """CTEs scoring every point of ``points`` (pid, id, label, x1..x4) by brute force over all pairs."""
    dist = " + ".join(f"(p.x{j} - q.x{j}) * (p.x{j} - q.x{j})" for j in range(1, 5))
    return f"""
, pts AS ({points})
, per AS (
  SELECT p.pid, q.label AS other, AVG({dist}) AS mean_d
  FROM pts p JOIN pts q ON p.pid <> q.pid
  GROUP BY p.pid, q.label
), ab AS (
  SELECT p.pid, p.id, p.label,
         MAX(CASE WHEN per.other = p.label THEN per.mean_d END) AS a,
         MIN(CASE WHEN per.other <> p.label THEN per.mean_d END) AS b
  FROM pts p LEFT JOIN per ON per.pid = p.pid
  GROUP BY p.pid, p.id, p.label
), scored AS (
  SELECT *, CASE WHEN a IS NULL OR b IS NULL OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab
)
"""


_RAW_POINTS = """
  SELECT row_number() OVER () AS pid, id, prediction AS label, v[1] AS x1, v[2] AS x2, v[3] AS x3, v[4] AS x4
  FROM decoded WHERE v IS NOT NULL AND prediction IS NOT NULL"""

ROW_SILHOUETTES_SQL = _DECODED + pairwise_silhouette(_RAW_POINTS) + """
SELECT id, label AS prediction, a, b, s AS silhouette FROM scored
"""

CLUSTER_SILHOUETTES_SQL = _DECODED + pairwise_silhouette(_RAW_POINTS) + """
SELECT label AS prediction, COUNT(*) AS size,
       CASE WHEN (SELECT COUNT(DISTINCT label) FROM scored) < 2 THEN NULL ELSE AVG(s) END AS mean_silhouette,
       COUNT(*) FILTER (WHERE a IS NULL) AS singletons
FROM scored GROUP BY label
"""

_SCALED_POINTS = """
  SELECT pid, id, label,
         CASE WHEN s1 = 0 THEN 0.0 ELSE y1 / s1 END AS x1, CASE WHEN s2 = 0 THEN 0.0 ELSE y2 / s2 END AS x2,
         CASE WHEN s3 = 0 THEN 0.0 ELSE y3 / s3 END AS x3, CASE WHEN s4 = 0 THEN 0.0 ELSE y4 / s4 END AS x4
  FROM (SELECT row_number() OVER () AS pid, id, prediction AS label, v[1] AS y1, v[2] AS y2, v[3] AS y3, v[4] AS y4
        FROM decoded WHERE v IS NOT NULL AND prediction IS NOT NULL) r,
       (SELECT COALESCE(stddev_samp(v[1]), 0) AS s1, COALESCE(stddev_samp(v[2]), 0) AS s2,
               COALESCE(stddev_samp(v[3]), 0) AS s3, COALESCE(stddev_samp(v[4]), 0) AS s4
        FROM decoded WHERE v IS NOT NULL AND prediction IS NOT NULL) dev"""

STORED_SILHOUETTE_SQL = f"""
WITH raw_scores AS (
  {_DECODED.replace("WITH raw AS", "WITH raw AS", 1)}{pairwise_silhouette(_RAW_POINTS)}
  SELECT COUNT(*) AS rows, CAST(COUNT(DISTINCT label) AS INTEGER) AS clusters,
         CASE WHEN COUNT(DISTINCT label) < 2 THEN NULL ELSE AVG(s) END AS silhouette_raw
  FROM scored
), scaled_scores AS (
  {_DECODED}{pairwise_silhouette(_SCALED_POINTS)}
  SELECT CASE WHEN COUNT(DISTINCT label) < 2 THEN NULL ELSE AVG(s) END AS silhouette_scaled FROM scored
)
SELECT rows, clusters, silhouette_raw, silhouette_scaled FROM raw_scores, scaled_scores
"""
