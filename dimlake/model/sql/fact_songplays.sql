-- Without songplay_id, whose values are free.
SELECT * EXCLUDE landed_at FROM landed_facts
