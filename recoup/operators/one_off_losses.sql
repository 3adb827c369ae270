WITH lines AS (
    SELECT location_id, pack_id, order_id, coalesce(net_sales, 0) AS net, ship_date >= $as_of::DATE - INTERVAL 3 MONTH AS recent
    FROM transaction_lines JOIN deliveries USING (delivery_id) JOIN sku_packs USING (sku)
    WHERE ship_date > $as_of::DATE - INTERVAL 15 MONTH AND ship_date <= $as_of::DATE
), losses AS (
    SELECT location_id, pack_id, sum(net) AS whole, coalesce(sum(net) FILTER (recent), 0) AS latest
    FROM lines GROUP BY ALL HAVING whole - 5 * latest > 5000
), without_one AS (
    -- The loss rule over again, for every order on the lines that are left.
    SELECT l.location_id, l.pack_id, l.whole, l.latest, o.order_id, o.net AS order_rev,
        (SELECT coalesce(sum(net), 0) - 5 * coalesce(sum(net) FILTER (recent), 0) FROM lines x
         WHERE x.location_id IS NOT DISTINCT FROM l.location_id AND x.pack_id IS NOT DISTINCT FROM l.pack_id
             AND x.order_id IS DISTINCT FROM o.order_id) AS fifths
    FROM losses l LEFT JOIN (SELECT location_id, pack_id, order_id, sum(net) AS net FROM lines WHERE order_id IS NOT NULL GROUP BY ALL) o
        ON o.location_id IS NOT DISTINCT FROM l.location_id AND o.pack_id IS NOT DISTINCT FROM l.pack_id
)
SELECT location_id, pack_id, round((whole - 5 * latest) * 0.2, 2), order_id, order_rev,
    CASE WHEN order_id IS NOT NULL THEN round(fifths * 0.2, 2) END, order_id IS NOT NULL AND fifths <= 5000
FROM without_one QUALIFY row_number() OVER (PARTITION BY location_id, pack_id ORDER BY fifths, order_id) = 1
