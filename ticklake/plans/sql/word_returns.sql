-- Per word of the posts: mean return of their coins in the 24 hours after them.
WITH c AS (
  SELECT l.listing_id, l.coin, l.cycle_ts, ch.value AS d
  FROM post_listings l,
       json_each(CASE WHEN json_valid(l.body) AND json_type(l.body, '$.data.children') = 'ARRAY'
                      THEN json_extract(l.body, '$.data.children') ELSE '[]' END) ch
),
occ AS (
  SELECT listing_id, coin, cycle_ts,
    json_extract_string(d, '$.data.id') AS post_id,
    json_extract_string(d, '$.data.title') AS title,
    coalesce(json_extract_string(d, '$.data.selftext'), '') AS text,
    'https://www.reddit.com' || json_extract_string(d, '$.data.permalink') AS link,
    CASE WHEN json_type(d, '$.data.created_utc') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN to_timestamp(CAST(json_extract(d, '$.data.created_utc') AS DOUBLE)) END AS created
  FROM c
),
flat AS (
  SELECT coin, post_id,
    arg_max(title, (cycle_ts, listing_id)) AS title, arg_max(text, (cycle_ts, listing_id)) AS text,
    arg_max(link, (cycle_ts, listing_id)) AS link, arg_max(created, (cycle_ts, listing_id)) AS created
  FROM occ WHERE post_id IS NOT NULL GROUP BY coin, post_id
),
words AS (
  SELECT coin, post_id, created,
    list_filter(
      list_transform(
        string_split_regex(coalesce(title, '') || ' ' || coalesce(text, ''), '[\s\x0b\pZ\x{85}\x{1c}-\x{1f}]+'),
        lambda t: lower(regexp_replace(t, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g'))),
      lambda t: t <> '') AS ws
  FROM flat
),
tick AS (
  SELECT coin, "timestamp" AS ts, arg_max(price, seq) AS last_price, arg_min(price, seq) AS first_price
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
  GROUP BY coin, "timestamp"
),
base AS (
  SELECT w.coin, w.created + INTERVAL 24 HOUR AS later, w.ws, t.last_price AS base
  FROM words w ASOF JOIN tick t ON w.coin = t.coin AND w.created >= t.ts
),
moved AS (
  SELECT b.ws, (t.first_price - b.base) / b.base AS change
  FROM base b ASOF JOIN tick t ON b.coin = t.coin AND b.later <= t.ts
),
found AS (SELECT unnest(list_distinct(ws)) AS word, change FROM moved)
SELECT f.word, count(*) AS posts, avg(f.change) AS mean_return, any_value(x.valence) AS valence
FROM found f LEFT JOIN sentiment_lexicon x ON x.token = f.word GROUP BY f.word
