-- Each record's tokens that are IPR followed by ASCII digits, order and repeats kept.
SELECT entry,
       CASE WHEN interpro IS NULL THEN []::VARCHAR[]
            ELSE list_filter(string_split(interpro, ';'), lambda x: regexp_full_match(x, 'IPR[0-9]+')) END AS domains
FROM protein_entries
