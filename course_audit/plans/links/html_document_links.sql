-- The links of item bodies and fetched pages alike. It cuts a text into comments, scripts, styles
-- and tags, and each tag into attributes.
WITH texts AS (
  SELECT 'item' AS kind, pk1 AS id, main_data AS html FROM course_contents
  UNION ALL
  SELECT 'page', page_id, html FROM pages
),
cut AS (
  SELECT kind, id, regexp_extract_all(
    html,
    '(?is)<!--.*?(?:-->|$)|<script[\s/>].*?(?:</script|$)|<style[\s/>].*?(?:</style|$)'
      || '|<[a-z](?:=\s*"[^"]*(?:"|$)|=\s*''[^'']*(?:''|$)|[^>])*(?:>|$)'
  ) AS tokens
  FROM texts
),
tokens AS (
  SELECT kind, id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM cut
),
tags AS (
  SELECT
    kind,
    id,
    token_no,
    lower(regexp_extract(token, '^<(\w+)', 1)) AS tag,
    regexp_extract_all(token, '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?') AS attributes
  FROM tokens
  WHERE regexp_full_match(token, '(?is)<(?:a|img)[\s/].*>')
),
links AS (
  SELECT *, list_filter(
    attributes, lambda a: lower(regexp_extract(a, '^[^\s=]+')) = CASE tag WHEN 'a' THEN 'href' ELSE 'src' END
  )[-1] AS attribute
  FROM tags
),
written AS (
  SELECT *, regexp_replace(attribute, '(?s)^\w+\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3') AS url
  FROM links
  WHERE attribute IS NOT NULL
)
SELECT
  kind,
  id,
  (row_number() OVER (PARTITION BY kind, id ORDER BY tag, token_no) - 1)::INTEGER AS pos,
  tag,
  -- Only the references that an editor writes by itself are decoded here.
  url.replace('&#x27;', '''').replace('&#39;', '''').replace('&quot;', '"')
    .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS url
FROM written
