SELECT commit_id, consumer_group, topic, record_partition, committed_at,
       lag(next_offset) OVER (PARTITION BY consumer_group, topic, record_partition
                              ORDER BY commit_id) AS from_offset,
       next_offset AS to_offset,
       from_offset - to_offset AS rewound_offsets
FROM offset_commits
QUALIFY rewound_offsets > 0
