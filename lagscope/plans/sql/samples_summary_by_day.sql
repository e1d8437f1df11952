-- Samples, exact p50/p99 and the largest latency per UTC day of writing.
SELECT CAST(make_timestamp((epoch_us(time) // 86400000000) * 86400000000) AS DATE) AS day, count(*) AS samples,
       quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms, max(latency) AS max_ms
FROM latency_samples GROUP BY 1
