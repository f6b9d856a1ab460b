WITH stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w),
t AS (SELECT request_id, CASE WHEN lower(text) = '' THEN ['']
            WHEN rtrim(lower(text), ws.w) = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(rtrim(lower(text), ws.w), '[ \t\n\x0B\f\r]') END AS toks FROM score_requests, ws WHERE text IS NOT NULL),
p AS (SELECT request_id, unnest(toks) AS w FROM t),
kept AS (SELECT p.* FROM p, stops WHERE NOT list_contains(stops.s, lower(w))),
vocab AS MATERIALIZED (SELECT DISTINCT w FROM kept),
b AS MATERIALIZED (
  SELECT w, hex(encode(w)) || '00000000' x, unnest(range(strlen(w) // 4 + 1)) i FROM vocab),
k1 AS MATERIALIZED (
  SELECT w, i, ('0x' || substr(x, 8*i+7, 2) || substr(x, 8*i+5, 2) || substr(x, 8*i+3, 2)
    || substr(x, 8*i+1, 2))::BIGINT::HUGEINT * 3432918353 % 4294967296 k FROM b),
k2 AS MATERIALIZED (
  SELECT w, list(((k*32768 % 4294967296 + k//131072) * 461845907 % 4294967296)::BIGINT ORDER BY i) ks
  FROM k1 GROUP BY w),
h0 AS MATERIALIZED (
  SELECT w, xor(xor(list_reduce([42::BIGINT] || ks[1:len(ks)-1], lambda a, z:
    ((xor(a, z)*8192 % 4294967296 + xor(a, z)//524288)*5 + 3864292196) % 4294967296),
    ks[-1]), strlen(w)) h FROM k2),
h1 AS MATERIALIZED (SELECT w, (xor(h, h >> 16)::HUGEINT * 2246822507 % 4294967296)::BIGINT h FROM h0),
h2 AS MATERIALIZED (SELECT w, (xor(h, h >> 13)::HUGEINT * 3266489909 % 4294967296)::BIGINT h FROM h1),
buckets AS (SELECT w, CAST(((xor(h, h >> 16) - (h >> 31) * 4294967296) % 1000 + 1000) % 1000 AS INTEGER) AS bucket FROM h2)
SELECT request_id, bucket, CAST(count(*) AS DOUBLE) AS count FROM kept JOIN buckets USING (w)
GROUP BY request_id, bucket
