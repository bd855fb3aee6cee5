-- One row per distinct post of a coin; the copy from the latest listing wins.
WITH c AS (
  SELECT l.listing_id, l.coin, l.cycle_ts, ch.value AS d
  FROM post_listings l,
       json_each(CASE WHEN json_valid(l.body) AND json_type(l.body, '$.data.children') = 'ARRAY'
                      THEN json_extract(l.body, '$.data.children') ELSE '[]' END) ch
),
p AS (
  SELECT listing_id, coin, cycle_ts,
    json_extract_string(d, '$.data.id') AS post_id,
    json_extract_string(d, '$.data.title') AS title,
    coalesce(json_extract_string(d, '$.data.selftext'), '') AS text,
    'https://www.reddit.com' || json_extract_string(d, '$.data.permalink') AS link,
    CASE WHEN json_type(d, '$.data.created_utc') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN to_timestamp(CAST(json_extract(d, '$.data.created_utc') AS DOUBLE)) END AS created
  FROM c
)
SELECT coin, post_id,
  arg_max(title, (cycle_ts, listing_id)) AS title,
  arg_max(text, (cycle_ts, listing_id)) AS text,
  arg_max(link, (cycle_ts, listing_id)) AS link,
  arg_max(created, (cycle_ts, listing_id)) AS created
FROM p WHERE post_id IS NOT NULL
GROUP BY coin, post_id
