-- The status samples that hold a plain number, once each.
SELECT DISTINCT source_id, make_timestamp(epoch_us(sampled_at)) AS sampled_at, variable_name,
       try_cast(variable_value AS BIGINT) AS reading
FROM status_samples
WHERE regexp_full_match(variable_value, '[0-9]{1,18}')
