-- Latest commit per group and partition against the end of each log partition.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY group_id, topic, kafka_partition
    ORDER BY committed_at DESC, committed_offset DESC) AS r
  FROM consumer_commits
), ends AS (
  SELECT topic, kafka_partition, max(log_offset) + 1 AS log_end
  FROM sensor_messages GROUP BY topic, kafka_partition
)
SELECT c.group_id, c.topic, c.kafka_partition, c.committed_offset, c.committed_at,
       e.log_end, e.log_end - c.committed_offset AS lag
FROM ranked c LEFT JOIN ends e USING (topic, kafka_partition)
WHERE c.r = 1
