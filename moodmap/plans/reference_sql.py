"""DuckDB statements that state what several jobs return.

They run over the input tables registered as views under their own names and
serve as independent checks of the Spark jobs in the tests.  They are written
for DuckDB's dialect (RE2 regular expressions, ``unnest``, ``arg_min``).
"""

# The ordered gazetteer: normalised register names (two-character names left
# out, corrected numbers applied), then lower-cased aliases ranked by alias.
GAZETTEER_SQL = r"""
WITH official AS (
  SELECT regexp_replace(
           regexp_replace(
             replace(regexp_replace(lower(r.commune_name), '(?s)\(.+\)', ''), ' ', ''),
             '(?s)/.+', ''),
           '[^\p{L}\p{N}_]', '', 'g') AS name,
         coalesce(c.commune_id, r.commune_id) AS commune_id,
         r.canton,
         CAST(r.line_no AS BIGINT) AS priority
  FROM commune_register r LEFT JOIN id_corrections c ON c.line_no = r.line_no
)
SELECT name, commune_id, canton, priority FROM official WHERE length(name) <> 2
UNION ALL
SELECT lower(alias), commune_id, canton,
       CAST(1000000 + row_number() OVER (ORDER BY alias) - 1 AS BIGINT)
FROM place_aliases
"""

# Every raw row with its given label, month and place (first matching tag).
LOCATED_SQL = r"""
WITH gaz AS (""" + GAZETTEER_SQL + r"""),
first_names AS (
  SELECT name, arg_min(commune_id, priority) AS commune_id, arg_min(canton, priority) AS canton
  FROM gaz GROUP BY name
),
p AS (
  SELECT row_number() OVER () AS rid, post_id, harvested_at,
         _source.main AS text, _source.sentiment AS sentiment, _source.lang AS lang,
         _source.tags AS tags, _source.date_found AS date_found,
         CASE _source.sentiment WHEN 'POSITIVE' THEN 0.0 WHEN 'NEUTRAL' THEN 1.0
              WHEN 'NEGATIVE' THEN 2.0 END::DOUBLE AS label,
         CASE WHEN len(string_split(_source.date_found, '-')) >= 2
              THEN string_split(_source.date_found, '-')[2] END AS month
  FROM harvested_posts
),
exploded AS (
  SELECT rid, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM p
),
hits AS (
  SELECT e.rid, arg_min(f.commune_id, e.pos) AS commune_id, arg_min(f.canton, e.pos) AS canton
  FROM exploded e JOIN first_names f ON f.name = lower(e.tag)
  GROUP BY e.rid
)
SELECT p.*, hits.commune_id, hits.canton FROM p LEFT JOIN hits USING (rid)
"""

REGION_SENTIMENT_SCORE_SQL = r"""
WITH l AS (""" + LOCATED_SQL + r""")
SELECT canton,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS happy,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS neutral,
       CAST(count(*) AS BIGINT) AS total,
       (count(*) FILTER (WHERE label = 0)) / count(*) * 0.7
         + (count(*) FILTER (WHERE label = 1)) / count(*) * 0.3 AS score
FROM l WHERE canton IS NOT NULL AND label IS NOT NULL
GROUP BY canton
"""

HAPPIEST_REGION_GIVEN_LABELS_SQL = r"""
WITH l AS (""" + LOCATED_SQL + r""")
SELECT canton,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS happy,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS neutral,
       CAST(count(*) AS BIGINT) AS total,
       (count(*) FILTER (WHERE label = 0)) / count(*) * 0.7
         + (count(*) FILTER (WHERE label = 1)) / count(*) * 0.3 AS score
FROM l WHERE canton IS NOT NULL AND label IS NOT NULL AND lang = 'en'
GROUP BY canton
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
"""

REGION_SENTIMENT_COUNTS_SQL = r"""
SELECT canton, happy, neutral, total FROM (""" + REGION_SENTIMENT_SCORE_SQL + r""")
WHERE happy > 0 AND neutral > 0
"""

REGION_COUNTS_SQL = r"""
WITH l AS (""" + LOCATED_SQL + r""")
SELECT canton, CAST(count(*) AS BIGINT) AS posts FROM l WHERE canton IS NOT NULL GROUP BY canton
"""

LOCATE_BY_TAGS_SQL = r"""
SELECT post_id, harvested_at, commune_id, canton FROM (""" + LOCATED_SQL + r""")
"""

REGION_BY_MONTH_SQL = r"""
WITH l AS (""" + LOCATED_SQL + r"""),
grid AS (
  SELECT lab.label, s.canton, m.month
  FROM region_sites s,
       (SELECT unnest([0.0, 1.0, 2.0]::DOUBLE[]) AS label) lab,
       (SELECT lpad(CAST(unnest(range(1, 13)) AS VARCHAR), 2, '0') AS month) m
),
counts AS (
  SELECT label, canton, month, count(*) AS posts FROM l
  WHERE canton IS NOT NULL AND label IS NOT NULL GROUP BY ALL
)
SELECT g.label, g.canton, g.month, CAST(coalesce(c.posts, 0) AS BIGINT) AS posts
FROM grid g LEFT JOIN counts c USING (label, canton, month)
"""

PLACE_DENSITY_SQL = r"""
WITH l AS (""" + LOCATED_SQL + r""")
SELECT c.commune_id, CAST(c.posts AS BIGINT) AS posts, p.lat, p.lon
FROM (SELECT commune_id, count(*) AS posts FROM l WHERE commune_id IS NOT NULL GROUP BY 1) c
LEFT JOIN commune_points p USING (commune_id)
"""

SENTIMENT_BY_MONTH_SQL = r"""
WITH l AS (
  SELECT CASE _source.sentiment WHEN 'POSITIVE' THEN 0.0 WHEN 'NEUTRAL' THEN 1.0
              WHEN 'NEGATIVE' THEN 2.0 END::DOUBLE AS label,
         CASE WHEN len(string_split(_source.date_found, '-')) >= 2
              THEN string_split(_source.date_found, '-')[2] END AS month
  FROM harvested_posts
),
grid AS (
  SELECT lab.label, m.month
  FROM (SELECT unnest([0.0, 1.0, 2.0]::DOUBLE[]) AS label) lab,
       (SELECT lpad(CAST(unnest(range(1, 13)) AS VARCHAR), 2, '0') AS month) m
)
SELECT g.label, g.month, CAST(count(l.label) AS BIGINT) AS posts
FROM grid g LEFT JOIN l ON l.label = g.label AND l.month = g.month
GROUP BY g.label, g.month
"""

TAG_COUNTS_SQL = r"""
SELECT lower(tag) AS tag, CAST(count(*) AS BIGINT) AS uses
FROM (SELECT unnest(_source.tags) AS tag FROM harvested_posts)
WHERE tag IS NOT NULL GROUP BY 1
"""

TAG_COUNTS_BY_SENTIMENT_SQL = r"""
SELECT label, lower(tag) AS tag, CAST(count(*) AS BIGINT) AS uses
FROM (SELECT CASE _source.sentiment WHEN 'POSITIVE' THEN 0.0 WHEN 'NEUTRAL' THEN 1.0
                   WHEN 'NEGATIVE' THEN 2.0 END::DOUBLE AS label,
             unnest(_source.tags) AS tag FROM harvested_posts)
WHERE tag IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2
"""

TOP_TAGS_SQL = r"""
SELECT label, CAST(rank AS INTEGER) AS rank, tag, uses FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY uses DESC, tag) AS rank
  FROM (""" + TAG_COUNTS_BY_SENTIMENT_SQL + r""")
) WHERE rank <= 1000
"""

LATEST_POST_SNAPSHOTS_SQL = r"""
SELECT DISTINCT ON (post_id) post_id, harvested_at, _source.main AS text,
       _source.sentiment AS sentiment, _source.lang AS lang, _source.tags AS tags,
       _source.date_found AS date_found
FROM harvested_posts ORDER BY post_id, harvested_at DESC
"""

QUARANTINE_SQL = r"""
WITH p AS (
  SELECT post_id, harvested_at, _source.main AS main, _source.sentiment AS sentiment,
         CASE WHEN len(string_split(_source.date_found, '-')) >= 2
              THEN string_split(_source.date_found, '-')[2] END AS month
  FROM harvested_posts
)
SELECT post_id, harvested_at, 'no_text' AS reason FROM p WHERE main IS NULL
UNION ALL
SELECT post_id, harvested_at, 'bad_sentiment' FROM p
WHERE sentiment IS NOT NULL AND sentiment NOT IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')
UNION ALL
SELECT post_id, harvested_at, 'no_month' FROM p
WHERE month IS NULL OR month NOT IN ('01','02','03','04','05','06','07','08','09','10','11','12')
"""

ENCODE_SENTIMENT_SQL = r"""
SELECT post_id, harvested_at,
       CASE _source.sentiment WHEN 'POSITIVE' THEN 0.0 WHEN 'NEUTRAL' THEN 1.0
            WHEN 'NEGATIVE' THEN 2.0 END::DOUBLE AS label
FROM harvested_posts
"""

EXTRACT_MONTH_SQL = r"""
SELECT post_id, harvested_at,
       CASE WHEN len(string_split(_source.date_found, '-')) >= 2
            THEN string_split(_source.date_found, '-')[2] END AS month
FROM harvested_posts
"""

TRAINING_POSTS_SQL = r"""
SELECT post_id, harvested_at, _source.main AS text,
       CASE _source.sentiment WHEN 'POSITIVE' THEN 0.0 WHEN 'NEUTRAL' THEN 1.0
            WHEN 'NEGATIVE' THEN 2.0 END::DOUBLE AS label
FROM harvested_posts
WHERE _source.sentiment IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE') AND _source.lang = 'en'
"""

UNLABELLED_POSTS_SQL = r"""
SELECT post_id, harvested_at, _source.main AS text, _source.lang AS lang
FROM harvested_posts
WHERE _source.sentiment IS NULL AND _source.lang IN ('en', 'U')
"""

SENTIMENT_COUNTS_SQL = r"""
SELECT label, CAST(count(*) AS BIGINT) AS posts FROM (""" + ENCODE_SENTIMENT_SQL + r""")
WHERE label IS NOT NULL GROUP BY label
"""

MONTHLY_VOLUME_SQL = r"""
WITH m AS (SELECT lpad(CAST(unnest(range(1, 13)) AS VARCHAR), 2, '0') AS month),
c AS (SELECT month, count(*) AS posts FROM (""" + EXTRACT_MONTH_SQL + r""") GROUP BY month)
SELECT m.month, CAST(coalesce(c.posts, 0) AS BIGINT) AS posts,
       coalesce(c.posts, 0) / 1000000.0 AS millions
FROM m LEFT JOIN c USING (month)
"""

NORMALIZE_PLACE_NAMES_SQL = r"""
SELECT line_no, commune_name,
       regexp_replace(
         regexp_replace(
           replace(regexp_replace(lower(commune_name), '(?s)\(.+\)', ''), ' ', ''),
           '(?s)/.+', ''),
         '[^\p{L}\p{N}_]', '', 'g') AS name
FROM commune_register
"""
