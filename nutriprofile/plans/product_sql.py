"""SQL statements of what the product reports return, over the ``products`` table.

Each constant states in plain SQL what the matching function in
``plans.products`` or ``plans.clustering`` returns; the tests run them with
an embedded SQL engine and compare.
"""

_F = ["energy_kcal_100g", "fat_100g", "proteins_100g", "carbohydrates_100g"]
_N = _F + ["sugars_100g", "salt_100g"]


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


FILL_MISSING_NUTRIENTS_SQL = f"""
SELECT COALESCE(id, 0) AS id, code, product_name, brands, categories, countries,
       {", ".join(f"{_fill(c)} AS {c}" for c in _N)},
       nutriscore_grade, created_t, last_modified_t
FROM products
"""

DROP_INCOMPLETE_PRODUCTS_SQL = f"""
SELECT * FROM products
WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _F)}
"""

ASSEMBLE_NUTRIENT_VECTORS_SQL = f"""
SELECT COALESCE(id, 0) AS id, [{", ".join(_fill(c) for c in _F)}] AS features
FROM products
"""

NUTRIENT_DEVIATIONS_SQL = " UNION ALL ".join(
    f"""SELECT {i} AS slot, '{c}' AS feature, COUNT(*) AS rows,
       COALESCE(stddev_samp({_fill(c)}), 0.0) AS deviation FROM products"""
    for i, c in enumerate(_F)
)

DEDUPE_PRODUCTS_SQL = """
SELECT id, code, product_name, brands, categories, countries, energy_kcal_100g, fat_100g,
       proteins_100g, carbohydrates_100g, sugars_100g, salt_100g, nutriscore_grade, created_t, last_modified_t
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY last_modified_t DESC, code DESC NULLS LAST, product_name DESC NULLS LAST, brands DESC NULLS LAST,
             categories DESC NULLS LAST, countries DESC NULLS LAST, energy_kcal_100g DESC NULLS LAST,
             fat_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST,
             sugars_100g DESC NULLS LAST, salt_100g DESC NULLS LAST, nutriscore_grade DESC NULLS LAST,
             created_t DESC NULLS LAST) AS rn
  FROM products WHERE id IS NOT NULL)
WHERE rn = 1
"""

DUPLICATE_ID_REPORT_SQL = """
SELECT id, COUNT(*) AS rows,
       COUNT(DISTINCT (code, product_name, brands, categories, countries, energy_kcal_100g, fat_100g,
                       proteins_100g, carbohydrates_100g, sugars_100g, salt_100g, nutriscore_grade,
                       created_t, last_modified_t)) AS versions,
       MIN(last_modified_t) AS first_modified, MAX(last_modified_t) AS last_modified
FROM products WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1
"""


def _class(c: str, limit: float) -> str:
    finite = f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})"
    return f"""SELECT '{c}' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE isnan({c})) AS nans,
       COUNT(*) FILTER (WHERE isinf({c})) AS infinite,
       COUNT(*) FILTER (WHERE {finite} AND {c} < 0) AS negative,
       COUNT(*) FILTER (WHERE {finite} AND {c} > {limit}) AS over_limit
FROM products"""


NUTRIENT_VALIDATION_REPORT_SQL = " UNION ALL ".join(
    _class(c, 900.0 if c == "energy_kcal_100g" else 100.0) for c in _N
)

REJECT_UNSCORABLE_PRODUCTS_SQL = f"""
SELECT *, CASE WHEN id IS NULL THEN 'null_id' ELSE 'infinite_feature' END AS reason
FROM products
WHERE id IS NULL OR {" OR ".join(f"isinf(COALESCE({c}, 0))" for c in _F)}
"""

# Used rows scaled by sample deviation over the used rows, then the five saved centroids.
_SCALED_USED = f"""
WITH used AS (
  SELECT id, {", ".join(f"{_fill(c)} AS x{i}" for i, c in enumerate(_F))}
  FROM products
  WHERE id IS NOT NULL AND NOT ({" OR ".join(f"isinf(COALESCE({c}, 0))" for c in _F)})
), dev AS (
  SELECT {", ".join(f"COALESCE(stddev_samp(x{i}), 0) AS s{i}" for i in range(4))} FROM used
), z AS (
  SELECT id, x0, x1, x2, x3, {", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE x{i} / s{i} END AS z{i}" for i in range(4))}
  FROM used, dev
), d AS (
  SELECT id, x0, x1, x2, x3,
    (z0-0.15)*(z0-0.15)+(z1-0.02)*(z1-0.02)+(z2-0.05)*(z2-0.05)+(z3-0.3)*(z3-0.3) AS d0,
    (z0-1.5)*(z0-1.5)+(z1-0.2)*(z1-0.2)+(z2-1.4)*(z2-1.4)+(z3-2.4)*(z3-2.4) AS d1,
    (z0-1.1)*(z0-1.1)+(z1-0.8)*(z1-0.8)+(z2-2.4)*(z2-2.4)+(z3-0.05)*(z3-0.05) AS d2,
    (z0-2.3)*(z0-2.3)+(z1-1.5)*(z1-1.5)+(z2-0.75)*(z2-0.75)+(z3-2.0)*(z3-2.0) AS d3,
    (z0-3.8)*(z0-3.8)+(z1-5.4)*(z1-5.4)+(z2-0.0)*(z2-0.0)+(z3-0.0)*(z3-0.0) AS d4
  FROM z
), nearest AS (
  SELECT id, x0, x1, x2, x3, least(d0, d1, d2, d3, d4) AS distance,
    CASE least(d0, d1, d2, d3, d4) WHEN d0 THEN 0 WHEN d1 THEN 1 WHEN d2 THEN 2 WHEN d3 THEN 3 ELSE 4 END AS prediction
  FROM d
)
"""

ASSIGN_NEAREST_CENTROID_SQL = _SCALED_USED + "SELECT id, prediction, distance FROM nearest"

CLUSTERING_COST_SQL = _SCALED_USED + """
SELECT CAST(c.cluster AS INTEGER) AS cluster, COUNT(n.id) AS size, COALESCE(SUM(n.distance), 0.0) AS cost
FROM (SELECT unnest(range(5)) AS cluster) c LEFT JOIN nearest n ON n.prediction = c.cluster
GROUP BY c.cluster
"""

CLUSTER_OUTLIERS_SQL = _SCALED_USED + """
, best AS (
  SELECT id, max({'d': distance, 'p': prediction, 'f': [x0, x1, x2, x3]}) AS w
  FROM nearest GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY w.d DESC, id ASC) AS INTEGER) AS rank,
       id, w.p AS prediction, w.d AS distance, w.f AS features
FROM best
ORDER BY w.d DESC, id ASC
LIMIT 100
"""

SCALE_NUTRIENTS_SQL = f"""
WITH f AS (
  SELECT COALESCE(id, 0) AS id, {", ".join(f"{_fill(c)} AS x{i}" for i, c in enumerate(_F))} FROM products
), dev AS (
  SELECT {", ".join(f"COALESCE(stddev_samp(x{i}), 0) AS s{i}" for i in range(4))} FROM f
)
SELECT id, [{", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE x{i} / s{i} END" for i in range(4))}] AS scaled_features
FROM f, dev
"""

BRAND_VARIANTS_SQL = r"""
SELECT brand, COUNT(*) AS rows, COUNT(DISTINCT brands) AS variants
FROM (SELECT brands,
             NULLIF(lower(regexp_replace(split_part(brands, ',', 1), '^\s+|\s+$', '', 'g')), '') AS brand
      FROM products)
WHERE brand IS NOT NULL
GROUP BY brand
"""


def _num_text(x: str) -> str:
    """Text of a double as the stored form writes it, for the value range of product nutrients."""
    return (
        f"CASE WHEN isinf({x}) THEN (CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END) "
        f"WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END"
    )


def _vector_text(xs: list[str]) -> str:
    nz = " + ".join(f"CASE WHEN {x} <> 0 OR isnan({x}) THEN 1 ELSE 0 END" for x in xs)
    idx = "CASE " + " ".join(f"WHEN {x} <> 0 OR isnan({x}) THEN {i}" for i, x in enumerate(xs)) + " END"
    val = "CASE " + " ".join(f"WHEN {x} <> 0 OR isnan({x}) THEN {_num_text(x)}" for x in xs) + " END"
    dense = " || ',' || ".join(_num_text(x) for x in xs)
    return (
        f"CASE WHEN ({nz}) = 0 THEN '(4,[],[])' "
        f"WHEN ({nz}) = 1 THEN '(4,[' || CAST({idx} AS VARCHAR) || '],[' || {val} || '])' "
        f"ELSE '[' || {dense} || ']' END"
    )


STORE_FEATURES_SQL = f"""
SELECT id, MAX(text) AS features
FROM (SELECT id, {_vector_text([_fill(c) for c in _F])} AS text FROM products WHERE id IS NOT NULL)
GROUP BY id
"""

PREVIEW_PRODUCTS_SQL = f"""
WITH f AS (
  SELECT id, {", ".join(f"{_fill(c)} AS {c}" for c in _F)} FROM products WHERE id IS NOT NULL
), t AS (
  SELECT *, {_vector_text(list(_F))} AS features FROM f
)
SELECT CAST(row_number() OVER (ORDER BY id, features) AS INTEGER) AS rank, id, {", ".join(_F)}, features
FROM t ORDER BY id, features LIMIT 5
"""
