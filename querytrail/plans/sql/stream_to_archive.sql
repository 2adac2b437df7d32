SELECT *, event_time::DATE AS event_date FROM ({{conform_events}})
