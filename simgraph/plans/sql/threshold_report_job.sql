-- Size, connectivity and EC agreement of the curated graph at four thresholds.
WITH RECURSIVE ranked AS (
  SELECT coalesce(entry, '') AS e, *,
         row_number() OVER (PARTITION BY coalesce(entry, '')
                            ORDER BY entry_name NULLS FIRST, protein_names NULLS FIRST, gene_names NULLS FIRST,
                                     organism NULLS FIRST, sequence NULLS FIRST, ec_number NULLS FIRST,
                                     interpro NULLS FIRST) AS rn
  FROM protein_entries
  WHERE sequence <> '' AND interpro <> ''
), valid AS (
  SELECT *, list_sort(list_distinct(list_filter(string_split(interpro, ';'),
                                                lambda x: regexp_full_match(x, 'IPR[0-9]+')))) AS domains
  FROM ranked
  WHERE rn = 1 AND regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]*')
), curated AS (
  SELECT e AS entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro, domains,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM valid
  WHERE len(domains) > 0 AND length(sequence) BETWEEN 1 AND 10000
), toks AS (
  SELECT entry, unnest(domains) AS tok FROM curated
), cand AS (
  SELECT DISTINCT a.entry AS src, b.entry AS dst FROM toks a JOIN toks b ON a.tok = b.tok WHERE a.entry <> b.entry
), scored AS (
  SELECT cand.src, cand.dst, len(list_intersect(a.domains, b.domains)) AS i,
         len(a.domains) + len(b.domains) - len(list_intersect(a.domains, b.domains)) AS u,
         abs(len(a.domains) - len(b.domains)) AS apart
  FROM cand JOIN curated a ON a.entry = cand.src JOIN curated b ON b.entry = cand.dst
), numbers AS (
  SELECT entry, list_filter(list_transform(string_split(coalesce(ec_number, ''), ';'), lambda x: trim(x)), lambda x: x <> '') AS ecs
  FROM curated
), thresholds AS (
  SELECT unnest([3, 5, 7, 9]) AS tenths
), links AS (
  SELECT tenths, src, dst FROM scored, thresholds WHERE i * 10 > tenths * u
), reach(tenths, v, w) AS (
  SELECT tenths, entry, entry FROM curated, thresholds
  UNION
  SELECT reach.tenths, reach.v, links.dst FROM reach JOIN links ON links.src = reach.w AND links.tenths = reach.tenths
), parts AS (
  SELECT tenths, component, count(*) AS n
  FROM (SELECT tenths, v, min(w) AS component FROM reach GROUP BY tenths, v) GROUP BY tenths, component
), sizes AS (
  SELECT tenths, count(*) FILTER (n = 1) AS isolated, count(*) AS components, max(n) AS largest FROM parts GROUP BY tenths
), agreed AS (
  SELECT tenths, count(*) AS links, count(*) FILTER (len(a.ecs) > 0 AND len(b.ecs) > 0) AS annotated,
         count(*) FILTER (list_has_any(a.ecs, b.ecs)) AS agreeing
  FROM links JOIN numbers a ON a.entry = src JOIN numbers b ON b.entry = dst
  WHERE src < dst GROUP BY tenths
)
SELECT tenths / 10 AS threshold, coalesce(links, 0) AS links, coalesce(isolated, 0) AS isolated,
       coalesce(components, 0) AS components, coalesce(largest, 0)::BIGINT AS largest_component,
       coalesce(annotated, 0) AS annotated_links, coalesce(agreeing, 0) AS agreeing_links,
       CASE WHEN annotated > 0 THEN agreeing / annotated END AS agreement
FROM thresholds LEFT JOIN sizes USING (tenths) LEFT JOIN agreed USING (tenths)
