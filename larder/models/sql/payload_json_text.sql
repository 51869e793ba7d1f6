SELECT log_item_id,
       (document -> '$.brand_name')::VARCHAR AS brand_json,
       (document -> '$.item_category')::VARCHAR AS category_json,
       (document -> '$.price_attributes[0].currency')::VARCHAR AS currency_json
FROM $log_documents
