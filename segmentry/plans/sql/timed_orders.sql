-- The orders with their purchase time, which must be written exactly as a real time.
SELECT * REPLACE (if(strftime(try_cast(order_purchase_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                     = order_purchase_timestamp, try_cast(order_purchase_timestamp AS TIMESTAMP), NULL) AS order_purchase_timestamp)
FROM shop_orders
