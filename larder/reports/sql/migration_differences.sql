SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (is_legacy) AS legacy_lines,
       count(*) FILTER (NOT is_legacy) AS lines,
       coalesce(sum(item_count) FILTER (is_legacy), 0)::BIGINT AS legacy_units,
       coalesce(sum(item_count) FILTER (NOT is_legacy), 0)::BIGINT AS units,
       count(*) FILTER (is_legacy AND had_promotion) AS legacy_promoted_lines,
       count(*) FILTER (NOT is_legacy AND had_promotion) AS promoted_lines,
       coalesce(sum(gross) FILTER (is_legacy), 0)::DECIMAL(38, 4) AS legacy_gross_value,
       coalesce(sum(gross) FILTER (NOT is_legacy), 0)::DECIMAL(38, 4) AS gross_value,
       legacy_gross_value::DOUBLE / nullif(gross_value::DOUBLE, 0) AS value_factor
FROM (
    SELECT *, item_count * product_price::DECIMAL(38, 4) AS gross
    FROM (SELECT *, true AS is_legacy FROM $order_item_fact_order_scope
          UNION ALL
          SELECT *, false FROM $order_item_fact)
)
GROUP BY order_month
