-- Measurements written on 2026-03-05 (UTC).
SELECT key, latency, epoch_id, time FROM latency_samples
WHERE time >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-06 00:00:00+00'
