SELECT source_id, seq, interval_utime, place < 20 AS admitted FROM ({{interval_places}})
