-- Each stored traffic_source spelling with its channel and row count.
SELECT traffic_source AS raw_value, CASE WHEN traffic_source IS NULL OR trim(split_part(traffic_source, '?', 1)) = '' THEN 'Unknown'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'ads' THEN 'Ads'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'email' THEN 'Email'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'social' THEN 'Social'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'organic' THEN 'Organic'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'referral' THEN 'Referral'
     WHEN lower(trim(split_part(traffic_source, '?', 1))) = 'direct' THEN 'Direct'
     ELSE 'Other' END AS channel, count(*) AS rows FROM cart_events GROUP BY traffic_source
