-- Each record's InterPro text split at ';', empty pieces removed, order and repeats kept.
SELECT entry, interpro,
       CASE WHEN interpro IS NULL THEN []::VARCHAR[]
            ELSE list_filter(string_split(interpro, ';'), lambda x: x <> '') END AS domains
FROM protein_entries
