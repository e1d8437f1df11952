SELECT k.topic AS sink_topic, quantile_cont((epoch_us(k.timestamp) - epoch_us(s.timestamp)) // 1000, [0.5, 0.99]) AS percentiles_ms
FROM source_topic s JOIN sink_topic k ON s.key = k.key
GROUP BY k.topic
