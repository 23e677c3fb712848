SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM @decoded_messages
