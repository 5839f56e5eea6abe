SELECT * FROM dim_time
