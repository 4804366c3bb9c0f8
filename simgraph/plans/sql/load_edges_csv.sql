-- Exported links with the weight text read as a number, or null.
SELECT source, target, CASE WHEN regexp_full_match(trim(weight, ' '||chr(9)||chr(10)||chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR trim(weight, ' '||chr(9)||chr(10)||chr(13)) IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
          THEN CAST(trim(weight, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS weight FROM link_rows
