-- Each day's messages: repeats, removals, unusable and late ones, and their delay.
WITH messages AS (
    SELECT *, count(*) AS deliveries FROM track_updates GROUP BY ALL
)
SELECT
    published_at::DATE AS publish_day,
    count(*) AS message_count,
    sum(deliveries - 1)::BIGINT AS redelivery_count,
    count(*) FILTER (removed) AS removal_count,
    count(*) FILTER (
        track_id IS NULL OR track_genre IS NULL OR fetched_at IS NULL
    ) AS unusable_count,
    count(*) FILTER (published_at > fetched_at + INTERVAL 1 HOUR) AS late_count,
    avg(date_sub('second', fetched_at, published_at)) AS avg_delay_seconds,
    max(date_sub('second', fetched_at, published_at)) AS max_delay_seconds
FROM messages
GROUP BY publish_day
