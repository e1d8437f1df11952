-- The measurement rows with their UTC day of writing.
SELECT key, latency, epoch_id, time, CAST(make_timestamp((epoch_us(time) // 86400000000) * 86400000000) AS DATE) AS day
FROM latency_samples
