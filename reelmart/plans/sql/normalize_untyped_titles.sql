-- Leniently typed title lines of every title.basics file with nine fields.
WITH rows_in AS (
    SELECT file_name, line_number,
           list_transform(f, lambda x: CASE WHEN x = '\N' THEN NULL ELSE array_to_string(list_transform(
               string_split(x, '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)),
               '\r', chr(13))), '\') END) AS d
    FROM dump_kinded WHERE kind = 'title.basics' AND line_number <> 1 AND len(f) = 9
)
SELECT file_name, line_number, d[1] AS tconst, d[2] AS titletype, d[3] AS primarytitle,
       d[4] AS originaltitle, coalesce(d[5] = '1', FALSE) AS isadult,
       CASE WHEN regexp_full_match(d[6], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(d[6]) AS INTEGER) END AS startyear,
       CASE WHEN regexp_full_match(d[7], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(d[7]) AS INTEGER) END AS endyear,
       CASE WHEN regexp_full_match(d[8], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(d[8]) AS INTEGER) END AS runtimeminutes,
       d[9] AS genres
FROM rows_in
