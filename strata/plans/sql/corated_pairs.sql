-- Every co-rated item pair per user.
WITH kept AS (
  SELECT "user", item, arg_max(rating, (rated_at, rating)) AS rating
  FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY "user", item
)
SELECT a."user", a.item AS item1, b.item AS item2, a.rating AS rating1, b.rating AS rating2
FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item
