WITH positions AS (
    SELECT consumer_group, topic, record_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
), records AS (
    SELECT *, coalesce(record_offset >= next_offset, true) AS is_unread
    FROM order_log
    JOIN (SELECT DISTINCT consumer_group, topic FROM offset_commits) USING (topic)
    LEFT JOIN positions USING (consumer_group, topic, record_partition)
)
SELECT consumer_group, topic, record_partition, next_offset,
       max(record_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread_records,
       min(record_time) FILTER (is_unread) AS oldest_unread,
       coalesce(next_offset < min(record_offset) OR next_offset > end_offset, false) AS out_of_range
FROM records
GROUP BY consumer_group, topic, record_partition, next_offset
