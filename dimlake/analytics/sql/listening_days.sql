SELECT DISTINCT user_id, ts::DATE AS day FROM plays WHERE user_id IS NOT NULL
