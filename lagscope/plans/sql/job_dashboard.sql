SELECT k.topic AS sink_topic, date_trunc('minute', k.timestamp) AS minute_start, count(*) AS samples,
       avg(trunc((epoch_us(k.timestamp) - epoch_us(s.timestamp)) / 1000)) AS avg_latency
FROM source_topic s JOIN sink_topic k ON s.key = k.key
GROUP BY ALL
