SELECT 'channel' AS breakdown, channel AS label, ifnull(as_money(total_revenue), 0) AS revenue
FROM channel_revenue GROUP BY channel
UNION ALL
SELECT 'plan_type', plan_type, ifnull(as_money(total_revenue), 0) FROM channel_revenue GROUP BY plan_type
