WITH whole AS (
    SELECT *, regexp_extract(COLUMNS('^(userid|iteminsession|status)$'),
                             '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS 'whole_\1'
    FROM log_data
)
SELECT userid, iteminsession, status, length,
       TRY_CAST(whole_userid AS BIGINT) AS userid_value,
       TRY_CAST(whole_iteminsession AS INTEGER) AS iteminsession_value,
       TRY_CAST(whole_status AS SMALLINT) AS status_value,
       TRY_CAST(length AS DOUBLE) AS length_value
FROM whole
