WITH events AS ${decoded_messages},
classed AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(broker_time))) AS hour_start,
        CASE WHEN blank THEN 'blank' WHEN _corrupt_record IS NOT NULL THEN 'corrupt'
             WHEN fault IS NOT NULL THEN fault
             WHEN epoch_us(event_timestamp + INTERVAL 24 HOURS) < epoch_us(broker_time) THEN 'late'
             ELSE 'on_time' END AS class
    FROM ${typed_events}
)
SELECT hour_start, count(*) AS messages,
    count(*) FILTER (class = 'blank') AS blank, count(*) FILTER (class = 'corrupt') AS corrupt,
    count(*) FILTER (class = 'missing_id') AS missing_id, count(*) FILTER (class = 'bad_time') AS bad_time,
    count(*) FILTER (class = 'bad_amount') AS bad_amount, count(*) FILTER (class = 'late') AS late,
    count(*) FILTER (class = 'on_time') AS on_time
FROM classed GROUP BY hour_start
