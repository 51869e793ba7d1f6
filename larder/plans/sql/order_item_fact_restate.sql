WITH stored AS (SELECT * EXCLUDE (run_no) FROM $order_item_fact_upsert),
rebuilt AS $order_item_fact
SELECT coalesce(rebuilt.order_item_id, stored.order_item_id) AS order_item_id,
       CASE WHEN stored.order_item_id IS NULL THEN 'insert'
            WHEN rebuilt.order_item_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       coalesce(rebuilt.order_id, stored.order_id) AS order_id,
       coalesce(rebuilt.item_id, stored.item_id) AS item_id,
       stored.item_count AS old_count, rebuilt.item_count AS new_count,
       stored.product_price AS old_price, rebuilt.product_price AS new_price
FROM stored FULL JOIN rebuilt ON rebuilt.order_item_id = stored.order_item_id
WHERE struct_update(stored, product_price_ex_vat := stored.product_price_ex_vat IS NULL)
      IS DISTINCT FROM
      struct_update(rebuilt, product_price_ex_vat := rebuilt.product_price_ex_vat IS NULL)
   OR abs(stored.product_price_ex_vat - rebuilt.product_price_ex_vat)
      > 1e-9 * abs(rebuilt.product_price_ex_vat)
