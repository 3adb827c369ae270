WITH bought AS (
    SELECT location_id, sku, max(ship_date) AS last FROM transaction_lines JOIN deliveries USING (delivery_id)
    WHERE ship_date <= $as_of::DATE AND location_id IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
), gone AS (
    SELECT DISTINCT sku FROM sku_packs WHERE pack_id IS NOT NULL AND sku NOT IN (SELECT sku FROM products)
), moves AS (
    SELECT g.sku, a.sku AS successor, count(*) AS n
    FROM gone g JOIN bought b USING (sku) JOIN bought a ON a.location_id = b.location_id AND a.last > b.last
    WHERE a.sku IN (SELECT sku FROM products)
        AND EXISTS (SELECT 1 FROM sku_packs x JOIN sku_packs y USING (pack_id) WHERE x.sku = g.sku AND y.sku = a.sku)
    GROUP BY g.sku, a.sku QUALIFY row_number() OVER (PARTITION BY g.sku ORDER BY count(*) DESC, a.sku) = 1
)
SELECT g.sku, count(*), any_value(successor), any_value(sku_name), coalesce(any_value(n), 0)
FROM gone g JOIN bought USING (sku) LEFT JOIN moves m ON m.sku = g.sku LEFT JOIN products p ON p.sku = m.successor
GROUP BY g.sku
