-- Implicit 0..5 ratings per customer and item from de-duplicated transactions.
WITH t AS (
  SELECT DISTINCT ON (txn_id) txn_id, "user",
         list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t]+'), lambda x: x <> '') AS items
  FROM baskets WHERE "user" IS NOT NULL
), tot AS (SELECT "user", count(*) AS total FROM t GROUP BY "user"),
sup AS (
  SELECT "user", item, count(*) AS support
  FROM (SELECT "user", unnest(list_distinct(items)) AS item FROM t) GROUP BY "user", item
), pref AS (
  SELECT s."user", s.item, ln(1 + s.support / tot.total) AS pref FROM sup s JOIN tot USING ("user")
), mx AS (SELECT item, max(pref) AS mp FROM pref GROUP BY item)
SELECT p."user", p.item, CAST(floor(5 * p.pref / mx.mp + 0.5) AS INTEGER) AS rating
FROM pref p JOIN mx USING (item)
