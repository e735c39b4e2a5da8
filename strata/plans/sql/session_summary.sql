-- One row per session: hit count, first user/referrer, start, whole seconds spent, exit page.
WITH h AS (
  SELECT DISTINCT ON (hit_id) hit_id, sessionid, userid, pageurl, referrer,
         CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS BIGINT) END AS t
  FROM pageviews
), o AS (
  SELECT *, row_number() OVER (PARTITION BY sessionid ORDER BY t, pageurl NULLS FIRST, userid NULLS FIRST,
                                  referrer NULLS FIRST, hit_id NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY sessionid) AS total
  FROM h WHERE t IS NOT NULL
)
SELECT f.sessionid, f.userid, f.total, f.t AS starttime, (l.t - f.t) // 1000 AS timespent,
       f.referrer, l.pageurl AS exitpage
FROM o f JOIN o l ON f.sessionid = l.sessionid AND f.rn = 1 AND l.rn = l.total
