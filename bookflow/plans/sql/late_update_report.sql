SELECT CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS received,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late,
    max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds
FROM rating_updates GROUP BY 1
