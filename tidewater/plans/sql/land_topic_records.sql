-- Every distinct record of all topics with its key and value decoded, and whether both were valid UTF-8.
SELECT DISTINCT ON (topic, partition, "offset")
    topic, partition, "offset", "timestamp", timestampType,
    utf8_replace(key) AS key_text, utf8_replace(value) AS value_text,
    coalesce(utf8_valid(key), true) AND coalesce(utf8_valid(value), true) AS valid
FROM topic_records
