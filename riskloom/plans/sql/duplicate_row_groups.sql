-- uses: records
SELECT first_row_id, client_id, copies AS group_size FROM records WHERE copies > 1
