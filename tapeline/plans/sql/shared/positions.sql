-- uses: envelopes
SELECT * FROM envelopes
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) = 1
