-- The raw log with its fields in the feed's declared order.
SELECT artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method,
       page, registration, sessionid, song, status, ts, useragent, userid, landed_at
FROM log_data
