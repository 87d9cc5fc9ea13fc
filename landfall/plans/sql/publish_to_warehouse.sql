-- uses: table_keys
SELECT table_name, n_rows FROM table_keys
