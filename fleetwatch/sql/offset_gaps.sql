-- Missing offsets between consecutive retained offsets of each topic partition.
WITH d AS (SELECT DISTINCT topic, kafka_partition, log_offset FROM sensor_messages),
p AS (
  SELECT topic, kafka_partition,
         lag(log_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY log_offset) AS after_offset,
         log_offset AS before_offset
  FROM d
)
SELECT topic, kafka_partition, after_offset, before_offset, before_offset - after_offset - 1 AS missing
FROM p WHERE before_offset - after_offset > 1
