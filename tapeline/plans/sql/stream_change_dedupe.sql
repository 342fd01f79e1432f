-- uses: changes
SELECT DISTINCT table_name, id, op, ts_ms, lsn FROM changes
