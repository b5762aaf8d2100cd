"""DuckDB statements that state what jobs over the timeline return, as independent checks of them."""

from moodmap.plans.reference_sql import GAZETTEER_SQL, LOCATED_SQL

# The newest snapshot of each post with its real time, day, label and place.
POST_TIMELINE_SQL = r"""
WITH located AS (""" + LOCATED_SQL + r"""),
authors AS (SELECT DISTINCT post_id, harvested_at, _source.author AS author FROM harvested_posts),
newest AS (
  SELECT DISTINCT ON (post_id) post_id, author, tags, label, commune_id, canton, date_found AS d
  FROM located JOIN authors USING (post_id, harvested_at) ORDER BY post_id, harvested_at DESC
),
timed AS (
  SELECT *, CASE
    WHEN regexp_full_match(d, '[0-9]{1,13}') THEN make_timestamp(CAST(d AS BIGINT) * 1000)
    WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d{4})?')
    THEN TRY_CAST(replace(regexp_extract(d, '^[^.Z+]{19}(\.\d+)?'), 'T', ' ') AS TIMESTAMP)
         - coalesce(TRY_CAST(replace(regexp_extract(d, '([+-]\d\d)\d\d$', 1), '+', '') || ':' || regexp_extract(d, '[+-]\d\d(\d\d)$', 1) || ':00' AS INTERVAL),
                    INTERVAL 0 SECOND)
    END AS moment
  FROM newest
)
SELECT post_id, author, moment AS posted_at,
       coalesce(CAST(moment AS DATE), CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END) AS day,
       tags, label, commune_id, canton
FROM timed
"""

# Getis-Ord statistic of municipality scores within 15 km.
MOOD_HOT_SPOTS_SQL = r"""
WITH t AS (""" + POST_TIMELINE_SQL + r"""),
places AS (
  SELECT commune_id, radians(any_value(lat)) AS lat, radians(any_value(lon)) AS lon, count(*) AS posts,
         avg(CASE label WHEN 0 THEN 1 ELSE 0 END) * 0.7 + avg(CASE label WHEN 1 THEN 1 ELSE 0 END) * 0.3 AS score
  FROM t JOIN commune_points USING (commune_id) WHERE label IS NOT NULL GROUP BY commune_id
),
whole AS (SELECT count(*) AS n, avg(score) AS mean, stddev_pop(score) AS s FROM places),
around AS (
  SELECT a.commune_id, any_value(a.posts) AS posts, any_value(a.score) AS score, count(*) AS k, sum(b.score) AS total
  FROM places a JOIN places b
    ON a.commune_id = b.commune_id
    OR 6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) <= 15
  GROUP BY a.commune_id
)
SELECT commune_id, posts, score, k, (total - k * mean) / (s * sqrt(k * (n - k) / (n - 1))) FROM around, whole
"""

# Scores from each post's newest snapshot up to the end of every harvest month.
REGION_SCORES_AS_OF_SQL = r"""
WITH l AS (SELECT *, strftime(harvested_at, '%Y-%m') AS harvest FROM (""" + LOCATED_SQL + r""")),
months AS (SELECT DISTINCT harvest AS as_of FROM l),
newest AS (
  SELECT as_of, post_id, arg_max(struct_pack(c := canton, l := label), harvested_at) AS s
  FROM months JOIN l ON harvest <= as_of GROUP BY as_of, post_id
)
SELECT as_of, s.c, count(*) FILTER (WHERE s.l = 0), count(*) FILTER (WHERE s.l = 1), count(*),
       count(*) FILTER (WHERE s.l = 0) / count(*) * 0.7 + count(*) FILTER (WHERE s.l = 1) / count(*) * 0.3
FROM newest WHERE s.c IS NOT NULL AND s.l IS NOT NULL GROUP BY as_of, s.c
"""

# Likes by tag against the mean likes of the other posts of the same account.
TAG_LIKE_RATIO_SQL = r"""
WITH newest AS (
  SELECT DISTINCT ON (post_id) post_id, _source.author AS author, _source.likes AS likes, _source.tags AS tags
  FROM harvested_posts ORDER BY post_id, harvested_at DESC
),
usual AS (
  SELECT post_id, tags, likes, (sum(likes) OVER a - likes) / (count(*) OVER a - 1) AS usual FROM newest
  WHERE author IS NOT NULL AND likes IS NOT NULL WINDOW a AS (PARTITION BY author) QUALIFY count(*) OVER a > 1
),
used AS (SELECT DISTINCT post_id, likes, usual, lower(unnest(tags)) AS tag FROM usual)
SELECT tag, count(*), CAST(sum(likes) AS BIGINT), sum(usual), sum(likes) / nullif(sum(usual), 0)
FROM used WHERE tag IS NOT NULL GROUP BY tag
"""

# Naive Bayes over tags other than place names, for posts without a region.
GUESS_UNPLACED_REGIONS_SQL = r"""
WITH t AS MATERIALIZED (""" + POST_TIMELINE_SQL + r"""),
names AS (SELECT DISTINCT name FROM (""" + GAZETTEER_SQL + r""")),
uses AS MATERIALIZED (
  SELECT * FROM (SELECT DISTINCT post_id, canton, lower(unnest(tags)) AS tag FROM t)
  WHERE tag IS NOT NULL AND tag NOT IN (SELECT name FROM names)
),
regions AS (SELECT canton, count(*) AS n FROM t WHERE canton IS NOT NULL GROUP BY canton),
held AS (SELECT canton, tag, count(*) AS k FROM uses WHERE canton IS NOT NULL GROUP BY ALL),
sizes AS (
  SELECT canton, n / sum(n) OVER () AS prior, coalesce((SELECT sum(k) FROM held h WHERE h.canton = r.canton), 0)
         + (SELECT count(DISTINCT tag) FROM held) AS size
  FROM regions r
),
known AS (SELECT post_id, tag FROM uses WHERE canton IS NULL AND tag IN (SELECT tag FROM held)),
weights AS (
  SELECT post_id, s.canton, ln(any_value(prior)) + sum(ln((coalesce(k, 0) + 1) / size)) AS w
  FROM known CROSS JOIN sizes s LEFT JOIN held h ON h.canton = s.canton AND h.tag = known.tag
  GROUP BY post_id, s.canton
),
shares AS (SELECT post_id, canton, exp(w - max(w) OVER (PARTITION BY post_id)) AS w FROM weights)
SELECT post_id, min(canton) FILTER (WHERE w >= 1 - 1e-9), 1 / sum(w) FROM shares GROUP BY post_id
"""
