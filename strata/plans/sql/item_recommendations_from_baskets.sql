-- Ten nearest neighbours per item over implicit ratings from baskets.
WITH t AS (
  SELECT DISTINCT ON (txn_id) txn_id, "user",
         list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t]+'), lambda x: x <> '') AS items
  FROM baskets WHERE "user" IS NOT NULL
), tot AS (SELECT "user", count(*) AS total FROM t GROUP BY "user"),
sup0 AS (
  SELECT "user", item, count(*) AS support
  FROM (SELECT "user", unnest(list_distinct(items)) AS item FROM t) GROUP BY "user", item
), pref AS (
  SELECT s."user", s.item, ln(1 + s.support / tot.total) AS pref FROM sup0 s JOIN tot USING ("user")
), mx AS (SELECT item, max(pref) AS mp FROM pref GROUP BY item),
kept AS (SELECT p."user", p.item, CAST(floor(5 * p.pref / mx.mp + 0.5) AS INTEGER) AS rating FROM pref p JOIN mx USING (item)), sup AS (SELECT item, count(*) AS support FROM kept GROUP BY item),
st AS (
  SELECT a.item AS item1, b.item AS item2, count(*) AS n,
         sum(a.rating * b.rating)::BIGINT AS sxy, sum(a.rating)::BIGINT AS sx, sum(b.rating)::BIGINT AS sy,
         sum(a.rating * a.rating)::BIGINT AS sxx, sum(b.rating * b.rating)::BIGINT AS syy
  FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item GROUP BY 1, 2
), sc AS (
  SELECT st.*, s1.support AS support1, s2.support AS support2,
         CASE WHEN sqrt((n * sxx - sx * sx)::DOUBLE) * sqrt((n * syy - sy * sy)::DOUBLE) <> 0
              THEN (n * sxy - sx * sy)::DOUBLE / (sqrt((n * sxx - sx * sx)::DOUBLE) * sqrt((n * syy - sy * sy)::DOUBLE)) END AS corr,
         CASE WHEN sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE) <> 0 THEN sxy / (sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE)) END AS cosine
  FROM st JOIN sup s1 ON s1.item = st.item1 JOIN sup s2 ON s2.item = st.item2
), m AS (
  SELECT item1, item2, n, corr, n / (n + 10.0) * corr AS reg_corr, cosine,
         n::DOUBLE / (support1 + support2 - n) AS jaccard
  FROM sc WHERE corr IS NOT NULL
), nb AS (
  SELECT item1 AS item, item2 AS neighbour, corr, reg_corr, cosine, jaccard FROM m
  UNION ALL
  SELECT item2 AS item, item1 AS neighbour, corr, reg_corr, cosine, jaccard FROM m
)
SELECT item, rank, neighbour, corr, reg_corr, cosine, jaccard FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item ORDER BY cosine DESC NULLS LAST, neighbour) AS INTEGER) AS rank FROM nb
) WHERE rank <= 10
