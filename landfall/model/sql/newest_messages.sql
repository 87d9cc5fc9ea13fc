-- uses: messages
SELECT unnest(arrival), feed_seq
FROM (
    SELECT * FROM messages
    WHERE immi_id IS NOT NULL
    QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY immi_id)
)
