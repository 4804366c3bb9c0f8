-- Naive Bayes over domains; each annotated record is predicted from the counts of all others.
WITH ranked AS (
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
), labelled AS (
  SELECT entry, domains, TRY_CAST(regexp_extract(coalesce(ec_number, ''), '^\s*([1-7])\s*\.', 1) AS INTEGER) AS true_class FROM curated
), classes AS (
  SELECT k, (SELECT count(*) FROM labelled WHERE true_class = k) AS n FROM range(1, 8) r(k)
), toks AS (
  SELECT entry, true_class, unnest(domains) AS tok FROM labelled
), counts AS (
  SELECT tok, true_class AS k, count(*) AS n FROM toks WHERE true_class IS NOT NULL GROUP BY tok, true_class
), evidence AS (
  SELECT entry, c.k, sum(ln((coalesce(o.n, 0) - own + 0.1::DOUBLE) / (c.n - own + 5))) AS s
  FROM (SELECT t.*, k, n, CASE WHEN true_class = k THEN 1 ELSE 0 END AS own FROM toks t, classes) c
  LEFT JOIN counts o ON o.tok = c.tok AND o.k = c.k
  GROUP BY entry, c.k
), scores AS (
  SELECT entry, true_class, k, round(s + ln(n - CASE WHEN true_class = k THEN 1 ELSE 0 END + 1), 9) AS score
  FROM evidence JOIN classes USING (k) JOIN labelled USING (entry)
)
SELECT entry, true_class, k::INTEGER AS predicted_class,
       1 / sum(exp(score - top)) OVER (PARTITION BY entry) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY entry) AS top FROM scores)
QUALIFY row_number() OVER (PARTITION BY entry ORDER BY score DESC, k) = 1
