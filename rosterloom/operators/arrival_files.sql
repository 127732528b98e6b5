-- One row per logged file with its first log time, log count and lag.
SELECT file_name, any_value(inbox) AS inbox, any_value(byte_size) AS byte_size,
       min(received_ts) AS received_ts, min(logged_ts) AS first_logged_ts, count(*) AS times_logged,
       CAST(floor(date_diff('microsecond', min(received_ts), min(logged_ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM file_arrivals
GROUP BY file_name
