-- Cosine with norms over co-raters.
WITH kept AS (
  SELECT "user", item, arg_max(rating, (rated_at, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY "user", item
), st AS (
  SELECT a.item AS item1, b.item AS item2, count(*) AS n,
         sum(a.rating * b.rating)::BIGINT AS sum_xy, sum(a.rating)::BIGINT AS sum_x, sum(b.rating)::BIGINT AS sum_y,
         sum(a.rating * a.rating)::BIGINT AS sum_xx, sum(b.rating * b.rating)::BIGINT AS sum_yy
  FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item GROUP BY 1, 2
), sup AS (SELECT item, count(*) AS support FROM kept GROUP BY item)
SELECT item1, item2, n, CASE WHEN sqrt(sum_xx::DOUBLE) * sqrt(sum_yy::DOUBLE) <> 0 THEN sum_xy / (sqrt(sum_xx::DOUBLE) * sqrt(sum_yy::DOUBLE)) END AS cosine
FROM st
