-- One SIMILAR relationship per link and pair of node rows matching its ends.
SELECT k.source, k.target, CASE WHEN regexp_full_match(trim(weight, ' '||chr(9)||chr(10)||chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR trim(weight, ' '||chr(9)||chr(10)||chr(13)) IN ('NaN')
          THEN CAST(trim(weight, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS weight, 'SIMILAR' AS type
FROM link_rows k JOIN node_rows a ON a.id = k.source JOIN node_rows b ON b.id = k.target
