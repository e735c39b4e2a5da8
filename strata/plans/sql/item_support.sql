-- Kept ratings with the number of kept ratings of their item.
WITH kept AS (
  SELECT "user", item, arg_max(rating, (rated_at, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY "user", item
)
SELECT k."user", k.item, k.rating, count(*) OVER (PARTITION BY k.item) AS support FROM kept k
