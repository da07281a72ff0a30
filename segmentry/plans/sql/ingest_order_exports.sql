-- The verdict on each line, with the values of the accepted ones.
SELECT file_name, line_no, verdict,
       if(verdict = 'ok', fields[1], NULL) AS order_id,
       if(verdict = 'ok', fields[2], NULL) AS customer_id,
       if(verdict = 'ok', fields[3], NULL) AS order_status,
       if(verdict = 'ok', purchased, NULL) AS order_purchase_timestamp
FROM checked_export_lines
