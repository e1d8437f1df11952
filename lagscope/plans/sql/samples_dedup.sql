-- Rows of each epoch's earliest write.
SELECT key, latency, epoch_id, time FROM latency_samples s
WHERE time = (SELECT min(time) FROM latency_samples f WHERE f.epoch_id = s.epoch_id)
