-- Gateway packets on device topics: exactly iot/device/<one level>.
SELECT packet_id, topic, client_id, qos, payload, received_at
FROM mqtt_packets
WHERE regexp_full_match(topic, 'iot/device/[^/]*')
