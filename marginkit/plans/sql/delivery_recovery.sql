-- Delivery money charged versus shipping paid, per supplier and invoice month.
SELECT clean_supplier, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       CAST(sum(coalesce(delivery_fee_total_excl_taxes, 0)) AS DECIMAL(28,6)) AS delivery_fee_total,
       CAST(sum(delivery_customer_charge) AS DECIMAL(28,6)) AS customer_charge_total,
       CAST(sum(delivery_contribution_total) AS DECIMAL(28,6)) AS contribution_total,
       CAST(sum(base_shipping_cost + supplier_delivery_fee) AS DECIMAL(28,6)) AS shipping_cost_total
FROM shipping_costs GROUP BY ALL
