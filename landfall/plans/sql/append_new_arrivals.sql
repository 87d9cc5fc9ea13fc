-- uses: arrivals, newest_messages
SELECT * EXCLUDE (feed_seq) FROM newest_messages ANTI JOIN arrivals USING (immi_id)
