-- Where each day's events are after each phase of an outage, without the count of failures.
SELECT phase, event_date, events AS events_captured,
       if(phase = 'outage', 0, events) AS events_archived,
       if(phase = 'outage', events, 0) AS queue_depth
FROM (SELECT *, unnest(['outage', 'recovered', 'again']) AS phase FROM ({{flush_on_interval}}))
