WITH body AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
  FROM training_lines),
pat AS (SELECT '\A' || repeat('("(?:[^"]|"")*"|(?:[^,"][^,]*)?),', 5) || '("(?:[^"]|"")*"|(?:[^,"][^,]*)?)\z' AS p),
raw AS (
  SELECT body.*, regexp_matches(b, pat.p) AS ok,
         regexp_extract(b, pat.p, 1) AS r0, regexp_extract(b, pat.p, 2) AS r1,
         regexp_extract(b, pat.p, 3) AS r2, regexp_extract(b, pat.p, 4) AS r3,
         regexp_extract(b, pat.p, 5) AS r4, regexp_extract(b, pat.p, 6) AS r5
  FROM body, pat),
fields AS (
  SELECT line_id, file, line_no, line, ok,
    nullif(CASE WHEN starts_with(r0, '"') THEN replace(r0[2:-2], '""', '"') ELSE r0 END, '') AS c0,
    nullif(CASE WHEN starts_with(r1, '"') THEN replace(r1[2:-2], '""', '"') ELSE r1 END, '') AS c1,
    nullif(CASE WHEN starts_with(r2, '"') THEN replace(r2[2:-2], '""', '"') ELSE r2 END, '') AS c2,
    nullif(CASE WHEN starts_with(r3, '"') THEN replace(r3[2:-2], '""', '"') ELSE r3 END, '') AS c3,
    nullif(CASE WHEN starts_with(r4, '"') THEN replace(r4[2:-2], '""', '"') ELSE r4 END, '') AS c4,
    nullif(CASE WHEN starts_with(r5, '"') THEN replace(r5[2:-2], '""', '"') ELSE r5 END, '') AS c5
  FROM raw),
classified AS (
  SELECT *, CASE WHEN ok AND regexp_full_match(trim(c0), '-?[0-9]+') THEN TRY_CAST(trim(c0) AS INTEGER) END AS label,
         CASE WHEN NOT ok THEN 'malformed'
              WHEN NOT regexp_full_match(coalesce(trim(c0), ''), '-?[0-9]+') OR TRY_CAST(trim(c0) AS INTEGER) IS NULL THEN 'bad_label'
              WHEN c5 IS NULL THEN 'missing_text' END AS reason
  FROM fields),
valid AS (SELECT line_id, label, c5 AS text FROM classified WHERE reason IS NULL),
stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w),
t AS (SELECT line_id, label, CASE WHEN lower(text) = '' THEN ['']
            WHEN rtrim(lower(text), ws.w) = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(rtrim(lower(text), ws.w), '[ \t\n\x0B\f\r]') END AS toks FROM valid, ws),
p AS (SELECT unnest(toks) AS w FROM t),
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
SELECT bucket, count(DISTINCT w) AS tokens, count(*) AS occurrences FROM kept JOIN buckets USING (w)
GROUP BY bucket HAVING count(DISTINCT w) >= 2
