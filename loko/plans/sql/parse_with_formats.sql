-- First explicit format each date text fits, and the time it gives.
WITH t AS (SELECT file_id, line_no, trim(date_text) AS s FROM measure_lines),
f AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(s, '([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})') THEN
            TRY_CAST(printf('20%s-%s-%s', s[7:8], s[1:2], s[4:5]) AS DATE)
            + CASE WHEN TRY_CAST(s[10:11] AS INT) <= 23 AND TRY_CAST(s[13:14] AS INT) <= 59 AND TRY_CAST(s[16:17] AS INT) <= 59
                   THEN make_time(TRY_CAST(s[10:11] AS INT), TRY_CAST(s[13:14] AS INT), TRY_CAST(s[16:17] AS DOUBLE)) END END AS f1,
        CASE WHEN regexp_full_match(s, '([0-9]{2})/([0-9]{2})/([0-9]{2}) (0[1-9]|1[0-2]):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])') THEN
            TRY_CAST(printf('20%s-%s-%s', s[7:8], s[1:2], s[4:5]) AS DATE)
            + CASE WHEN TRY_CAST(s[13:14] AS INT) <= 59 AND TRY_CAST(s[16:17] AS INT) <= 59
                   THEN make_time(TRY_CAST(s[10:11] AS INT) % 12 + CASE WHEN upper(s[19:20]) = 'PM' THEN 12 ELSE 0 END,
                                  TRY_CAST(s[13:14] AS INT), TRY_CAST(s[16:17] AS DOUBLE)) END END AS f2,
        CASE WHEN regexp_full_match(s, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})') THEN
            TRY_CAST(printf('%s-%02d-%02d', regexp_extract(s, '^[0-9]+/[0-9]+/([0-9]{4})', 1),
                            TRY_CAST(regexp_extract(s, '^([0-9]+)/', 1) AS INT), TRY_CAST(regexp_extract(s, '^[0-9]+/([0-9]+)/', 1) AS INT)) AS DATE)
            + CASE WHEN TRY_CAST(regexp_extract(s, ' ([0-9]+):', 1) AS INT) <= 23 AND TRY_CAST(regexp_extract(s, ':([0-9]+)$', 1) AS INT) <= 59
                   THEN make_time(TRY_CAST(regexp_extract(s, ' ([0-9]+):', 1) AS INT), TRY_CAST(regexp_extract(s, ':([0-9]+)$', 1) AS INT), 0.0) END END AS f3,
        CASE WHEN regexp_full_match(s, '([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})') THEN
            TRY_CAST(s[1:10] AS DATE)
            + CASE WHEN TRY_CAST(s[12:13] AS INT) <= 23 AND TRY_CAST(s[15:16] AS INT) <= 59 AND TRY_CAST(s[18:19] AS INT) <= 59
                   THEN make_time(TRY_CAST(s[12:13] AS INT), TRY_CAST(s[15:16] AS INT), TRY_CAST(s[18:19] AS DOUBLE)) END END AS f4,
        CASE WHEN regexp_full_match(s, '([0-9]{2})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})') THEN
            TRY_CAST(printf('20%s-%s-%s', s[7:8], s[4:5], s[1:2]) AS DATE)
            + CASE WHEN TRY_CAST(s[10:11] AS INT) <= 23 AND TRY_CAST(s[13:14] AS INT) <= 59 AND TRY_CAST(s[16:17] AS INT) <= 59
                   THEN make_time(TRY_CAST(s[10:11] AS INT), TRY_CAST(s[13:14] AS INT), TRY_CAST(s[16:17] AS DOUBLE)) END END AS f5,
        CASE WHEN regexp_full_match(s, '([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})') THEN
            TRY_CAST(printf('20%s-%s-%s', s[7:8], s[1:2], s[4:5]) AS DATE)
            + CASE WHEN TRY_CAST(regexp_extract(s, ' ([0-9]+):', 1) AS INT) <= 23 AND TRY_CAST(regexp_extract(s, ':([0-9]{2}):', 1) AS INT) <= 59
                        AND TRY_CAST(regexp_extract(s, ':([0-9]{2})$', 1) AS INT) <= 59
                   THEN make_time(TRY_CAST(regexp_extract(s, ' ([0-9]+):', 1) AS INT), TRY_CAST(regexp_extract(s, ':([0-9]{2}):', 1) AS INT),
                                  TRY_CAST(regexp_extract(s, ':([0-9]{2})$', 1) AS DOUBLE)) END END AS f6
    FROM t
)
SELECT file_id, line_no,
       CASE WHEN f1 IS NOT NULL THEN 1 WHEN f2 IS NOT NULL THEN 2 WHEN f3 IS NOT NULL THEN 3
            WHEN f4 IS NOT NULL THEN 4 WHEN f5 IS NOT NULL THEN 5 WHEN f6 IS NOT NULL THEN 6 END AS format_no,
       coalesce(f1, f2, f3, f4, f5, f6) AS date_time_hst
FROM f
