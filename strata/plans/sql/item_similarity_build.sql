-- Item-pair statistics over co-raters and the four similarity scores.
WITH kept AS (
  SELECT "user", item, arg_max(rating, (rated_at, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY "user", item
), sup AS (SELECT item, count(*) AS support FROM kept GROUP BY item),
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
)
SELECT item1, item2, n, corr, n / (n + 10.0) * corr AS reg_corr, cosine,
       n::DOUBLE / (support1 + support2 - n) AS jaccard
FROM sc
