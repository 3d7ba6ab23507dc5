SELECT topic_partition AS partition, topic_offset AS offset, msg_key AS key, decode(value) AS value,
       broker_time AS timestamp
FROM inventory_messages WHERE topic = 'inventory_readings'
