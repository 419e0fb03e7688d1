SELECT seq, kind, movie_id, (epoch_us(received_at) - epoch_us(scanned_at)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT * FROM till_events) WHERE received_at > scanned_at + INTERVAL 1 HOUR
