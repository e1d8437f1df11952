-- Average stored latency per minute of write time.
SELECT make_timestamp((epoch_us(time) // 60000000) * 60000000) AS bucket_start, count(*) AS samples,
       avg(latency) AS avg_latency
FROM latency_samples GROUP BY 1
