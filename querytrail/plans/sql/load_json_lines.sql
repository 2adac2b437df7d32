SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                  status::BIGINT AS status, port::BIGINT AS port)
FROM statement_archive
