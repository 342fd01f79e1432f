-- uses: creates
SELECT DISTINCT table_name, msg_partition, msg_offset, id, symbol, ts_ms FROM creates
