-- Each record's valid domains, distinct and sorted by code point.
SELECT entry,
       CASE WHEN interpro IS NULL THEN []::VARCHAR[]
            ELSE list_sort(list_distinct(list_filter(string_split(interpro, ';'),
                                                     lambda x: regexp_full_match(x, 'IPR[0-9]+')))) END AS domains
FROM protein_entries
