-- The decoded messages that name a city and a time.
SELECT * FROM @decoded_messages WHERE city IS NOT NULL AND loaded_time IS NOT NULL
