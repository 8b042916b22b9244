-- Kept and quarantined line counts for each candidate pair of margin bounds.
SELECT CAST(lo AS INTEGER) AS lower_bound, CAST(hi AS INTEGER) AS upper_bound,
       count(*) FILTER (WHERE line_category = 'DELIVERY' OR net_margin_pct BETWEEN lo AND hi) AS kept,
       count(*) FILTER (WHERE line_category <> 'DELIVERY' AND net_margin_pct < lo) AS too_low,
       count(*) FILTER (WHERE line_category <> 'DELIVERY' AND net_margin_pct > hi) AS too_high,
       count(*) FILTER (WHERE line_category <> 'DELIVERY' AND net_margin_pct IS NULL) AS null_margin
FROM (SELECT unnest([-50, -25, -10, 0]) AS lo) l
CROSS JOIN (SELECT unnest([40, 60, 80, 100]) AS hi) h
LEFT JOIN costed ON TRUE
GROUP BY lo, hi
