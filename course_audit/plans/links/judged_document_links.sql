-- uses: html_document_links
WITH normalized AS (
  SELECT
    kind,
    id,
    pos,
    url AS spelling,
    url.replace('%20', ' ')
      .regexp_replace('^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
      .replace(' ', '%20')
      .replace('@X@EmbeddedFile.requestUrlStub@X@', 'https://unilms.example.edu/')
      .lower() AS url
  FROM html_document_links
)
SELECT
  *,
  CASE
    WHEN url = '' THEN NULL
    WHEN contains(url, 'mail.example.edu/owa/redir.aspx') THEN 'mail_redirect'
    WHEN url = 'about:blank' THEN 'blank_page'
    WHEN contains(url, 'xid') AND contains(url, 'bbcswebdav') THEN 'managed_file'
    WHEN regexp_matches(url, '^https?://') AND NOT contains(url, 'unilms') THEN 'external'
    WHEN contains(url, '/images/ci/') THEN 'editor_image'
    WHEN regexp_matches(url, 'courses|webapps|bbcswebdav|webct|vista') AND NOT regexp_matches(
      url,
      '/institution/|/execute/viewdocumentation\?|/wvms-bb-unilms|/bb-collaborate-unilms|/vtbe-tinymce/tiny_mce'
        || '|webapps/login|webapps/portal|bbgs-nbc-content-integration-unilms|bb-selfpeer-unilms'
    ) THEN 'lms_path'
    WHEN NOT regexp_matches(url, '^(https://|http://|www|javascript:|mailto:|#|data:image/)')
      AND NOT regexp_matches(url, 'webapps|\.com|\.net|\.edu|\.org') THEN 'relative'
    ELSE 'other'
  END AS rule,
  rule IN ('mail_redirect', 'lms_path', 'relative') AS flagged
FROM normalized
