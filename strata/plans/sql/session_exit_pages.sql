-- The twenty most common exit pages, ties to the smaller page.
WITH h AS (
  SELECT DISTINCT ON (hit_id) hit_id, sessionid, userid, pageurl, referrer,
         CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS BIGINT) END AS t
  FROM pageviews
), o AS (
  SELECT sessionid, pageurl, row_number() OVER (PARTITION BY sessionid ORDER BY t DESC, pageurl DESC NULLS LAST,
         userid DESC NULLS LAST, referrer DESC NULLS LAST, hit_id DESC NULLS LAST) AS rn
  FROM h WHERE t IS NOT NULL
), e AS (SELECT pageurl AS exitpage, count(*) AS sessions FROM o WHERE rn = 1 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, exitpage) AS INTEGER) AS rank, exitpage, sessions
FROM e ORDER BY sessions DESC, exitpage LIMIT 20
