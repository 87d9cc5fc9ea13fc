-- uses: messages
SELECT
    immi_id,
    (row_number() OVER by_id)::INTEGER AS version,
    feed_seq AS from_seq,
    lead(feed_seq) OVER by_id AS to_seq,
    received_at, residency, entry_port, arrival_date, arrival_state, departure_date
FROM (
    SELECT * FROM messages
    WHERE immi_id IS NOT NULL
    QUALIFY arrival IS DISTINCT FROM lag(arrival) OVER (PARTITION BY immi_id ORDER BY feed_seq)
)
WINDOW by_id AS (PARTITION BY immi_id ORDER BY feed_seq)
