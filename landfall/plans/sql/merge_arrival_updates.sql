-- uses: arrivals, newest_messages
SELECT * FROM newest_messages
UNION ALL BY NAME
SELECT * FROM arrivals ANTI JOIN newest_messages USING (immi_id)
