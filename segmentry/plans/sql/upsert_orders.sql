-- The orders after the last valid export line of each has replaced or added it.
WITH winners AS (
    FROM checked_export_lines
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, NULL AS source_file, 'kept' AS action
FROM shop_orders
WHERE order_id NOT IN (SELECT fields[1] FROM winners)
UNION ALL
SELECT fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], fields[7], fields[8], file_name,
       if(fields[1] IN (SELECT order_id FROM shop_orders), 'replaced', 'inserted')
FROM winners
