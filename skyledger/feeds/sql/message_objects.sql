-- Each message with its value as JSON, if that is a well-formed UTF-8 object.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END::JSON AS doc
FROM (SELECT *, try(decode(value)) AS text FROM weather_messages)
