-- Abandonment rate per cleaned acquisition channel.
WITH g AS (SELECT CASE WHEN traffic_source IS NULL OR trim(split_part(traffic_source, '?', 1)) = '' THEN 'Unknown'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'ads' THEN 'Ads'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'email' THEN 'Email'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'social' THEN 'Social'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'organic' THEN 'Organic'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'referral' THEN 'Referral'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'direct' THEN 'Direct'
     ELSE 'Other' END AS channel, count(*) AS total_carts, sum(abandoned) AS abandoned_carts FROM cart_events GROUP BY 1),
t AS (SELECT sum(abandoned_carts) AS total FROM g)
SELECT channel, total_carts, abandoned_carts, CASE WHEN (total_carts) <> 0 THEN ((20000 * (abandoned_carts)::HUGEINT + (total_carts)) // (2 * (total_carts)))::DOUBLE / 100 END AS abandonment_pct,
       CASE WHEN (t.total) <> 0 THEN ((20000 * (abandoned_carts)::HUGEINT + (t.total)) // (2 * (t.total)))::DOUBLE / 100 END AS share_of_abandoned_pct
FROM g, t ORDER BY abandonment_pct DESC NULLS LAST, channel
