SELECT k.topic AS sink_topic, count(*) AS pairs,
       quantile_cont(trunc((epoch_us(k.timestamp) - epoch_us(s.timestamp)) / 1000), [0.5, 0.99]) AS p50_p99_ms
FROM source_topic s JOIN sink_topic k ON s.key = k.key
GROUP BY k.topic
