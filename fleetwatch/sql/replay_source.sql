-- The trainer's replay of iot-data from its latest committed offset per partition.
WITH starts AS (
  SELECT kafka_partition, committed_offset AS start_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS r
    FROM consumer_commits WHERE group_id = 'trainer' AND topic = 'iot-data') WHERE r = 1
), msgs AS (
  SELECT DISTINCT ON (topic, kafka_partition, log_offset) topic, kafka_partition, log_offset, msg_key, value, broker_time
  FROM sensor_messages WHERE topic = 'iot-data'
)
SELECT m.* FROM msgs m LEFT JOIN starts s USING (kafka_partition)
WHERE s.start_offset IS NULL OR m.log_offset >= s.start_offset
