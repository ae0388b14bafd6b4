-- Commits whose offset is below the previous commit of the same group and partition.
WITH d AS (
  SELECT DISTINCT group_id, topic, kafka_partition, committed_at, committed_offset FROM consumer_commits
), p AS (
  SELECT *, lag(committed_offset) OVER (
    PARTITION BY group_id, topic, kafka_partition ORDER BY committed_at, committed_offset) AS previous_offset
  FROM d
)
SELECT group_id, topic, kafka_partition, committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS "drop"
FROM p WHERE committed_offset < previous_offset
