SELECT bucket, name, min(created_at) AS created_at,
       CAST(floor(epoch_us(TIMESTAMPTZ '2027-01-01 09:30:00+00' - min(created_at)) / 86400000000) AS INTEGER) AS age_days
FROM bucket_objects
WHERE starts_with(name, 'speech-to-text/')
  AND (suffix(name, '.mp3') OR suffix(name, '.wav') OR suffix(name, '.flac') OR suffix(name, '.mp4')
       OR suffix(name, '.ogg') OR suffix(name, '.webm') OR suffix(name, '.m4a'))
  AND created_at <= TIMESTAMPTZ '2027-01-01 09:30:00+00' - INTERVAL 7 DAY
GROUP BY bucket, name
