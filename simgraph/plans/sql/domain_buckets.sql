-- Each node's bucket among 100: MD5 of '42:' and its sorted domain list, first 8 hex digits, mod 100.
SELECT entry AS id,
       CAST(('0x' || substr(md5('42:' || array_to_string(list_sort(list_filter(string_split(interpro, ';'), lambda x: x <> '')), ';')), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
FROM protein_entries
WHERE entry <> '' AND sequence <> '' AND interpro <> ''
