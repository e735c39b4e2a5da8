-- Sessions per (click count, converted) for the checkout goal.
WITH RECURSIVE h AS (
  SELECT DISTINCT ON (hit_id) hit_id, sessionid, userid, pageurl, referrer,
         CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS BIGINT) END AS t
  FROM pageviews
), o AS (
  SELECT sessionid, userid, pageurl, referrer, t,
         row_number() OVER (PARTITION BY sessionid ORDER BY t, pageurl NULLS FIRST, userid NULLS FIRST,
                               referrer NULLS FIRST, hit_id NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY sessionid) AS total
  FROM h WHERE t IS NOT NULL
), s AS (SELECT DISTINCT sessionid, total FROM o),
walk(sessionid, goal, steps, rn, matched) AS (
  SELECT s.sessionid, g.goal, g.steps, 0, 0 FROM s, goals g WHERE g.goal = 'checkout'
  UNION ALL
  SELECT w.sessionid, w.goal, w.steps, o.rn,
         w.matched + CASE WHEN w.matched < len(w.steps) AND starts_with(o.pageurl, w.steps[w.matched + 1]) THEN 1 ELSE 0 END
  FROM walk w JOIN o ON o.sessionid = w.sessionid AND o.rn = w.rn + 1
), fin AS (
  SELECT sessionid, goal, any_value(steps) AS steps, arg_max(matched, rn) AS matched FROM walk GROUP BY sessionid, goal
), st AS (
  SELECT fin.sessionid, fin.goal, fin.matched, s.total,
         CAST(CASE WHEN len(steps) = 0 OR matched = 0 THEN 0 WHEN matched >= len(steps) THEN 2 ELSE 1 END AS INTEGER) AS flowstatus
  FROM fin JOIN s USING (sessionid)
)
SELECT total, CAST(flowstatus = 2 AS INTEGER) AS converted, count(*) AS sessions FROM st GROUP BY 1, 2
