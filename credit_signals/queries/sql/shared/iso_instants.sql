-- The UTC instant that each valid text in the timestamp column of a table called events names.
SELECT text, make_timestamp(
    epoch_us(try_cast(part.day AS DATE)::TIMESTAMP)
    + coalesce(epoch_us(try_cast(part.clock AS TIME)), 0)
    + rpad(part.fraction, 6, '0')::BIGINT
    - coalesce(try_cast(part.sign || part.hours AS BIGINT) * 60 + try_cast(part.sign || part.minutes AS BIGINT), 0)
      * 60000000
) AS event_timestamp
FROM (
    SELECT text, regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS part
    FROM (SELECT DISTINCT "timestamp" AS text FROM events)
)
WHERE part.day >= '0001'
