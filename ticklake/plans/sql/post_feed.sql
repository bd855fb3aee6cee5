-- Per coin the five newest posts with score, label and excerpt.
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
  SELECT coin, post_id,
    list_filter(
      list_transform(
        string_split_regex(coalesce(title, '') || ' ' || coalesce(text, ''), '[\s\x0b\pZ\x{85}\x{1c}-\x{1f}]+'),
        lambda t: lower(regexp_replace(t, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g'))),
      lambda t: t <> '') AS ws
  FROM flat
),
ctx AS (
  SELECT coin, post_id, ws,
    list_transform(ws, lambda x, i: coalesce(CASE WHEN i > 1 THEN ws[i - 1] END IN ('very', 'really', 'extremely', 'so', 'super'), false)) AS boosted,
    list_transform(ws, lambda x, i:
      coalesce(CASE WHEN i > 1 THEN ws[i - 1] END IN ('not', 'no', 'never', 'isn''t', 'don''t', 'can''t', 'won''t', 'hardly'), false)
      OR coalesce(CASE WHEN i > 2 THEN ws[i - 2] END IN ('not', 'no', 'never', 'isn''t', 'don''t', 'can''t', 'won''t', 'hardly'), false)
      OR coalesce(CASE WHEN i > 3 THEN ws[i - 3] END IN ('not', 'no', 'never', 'isn''t', 'don''t', 'can''t', 'won''t', 'hardly'), false)) AS negated
  FROM words
),
toks AS (
  SELECT coin, post_id, unnest(ws) AS token, unnest(boosted) AS boosted, unnest(negated) AS negated FROM ctx
),
sums AS (
  SELECT t.coin, t.post_id,
    sum(CASE WHEN t.negated THEN (CASE WHEN t.boosted THEN x.valence + sign(x.valence) * 0.293e0 ELSE x.valence END) * -0.74e0
             ELSE (CASE WHEN t.boosted THEN x.valence + sign(x.valence) * 0.293e0 ELSE x.valence END) END) AS s
  FROM toks t JOIN sentiment_lexicon x ON t.token = x.token
  GROUP BY t.coin, t.post_id
),
scores AS (
  SELECT f.coin, f.post_id, CASE WHEN s.s IS NULL THEN 0e0 ELSE s.s / sqrt(s.s * s.s + 15e0) END AS sentiment
  FROM flat f LEFT JOIN sums s USING (coin, post_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY coin ORDER BY created DESC, post_id) AS rank FROM flat)
SELECT r.coin, CAST(r.rank AS INTEGER) AS rank, r.post_id, r.title, r.text, r.link, r.created, s.sentiment,
  CASE WHEN s.sentiment > 0.2e0 THEN 'Positive' WHEN s.sentiment < -0.2e0 THEN 'Negative' ELSE 'Neutral' END AS label,
  CASE WHEN length(r.text) > 200 THEN substr(r.text, 1, 200) || '...' ELSE r.text END AS excerpt
FROM ranked r JOIN scores s USING (coin, post_id)
WHERE r.rank <= 5
