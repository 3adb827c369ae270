WITH current_lines AS (
    SELECT DISTINCT * FROM transaction_lines QUALIFY rank() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), periods AS (
    SELECT account_id, sku, coalesce(net_sales, 0) AS net,
        ship_date BETWEEN $base::DATE - INTERVAL 3 MONTH AND $base::DATE AS in_base,
        ship_date BETWEEN $as_of::DATE - INTERVAL 3 MONTH AND $as_of::DATE AS in_current
    FROM current_lines
), coded AS (
    SELECT p.*, c.product_line_code FROM periods p LEFT JOIN products c USING (sku) WHERE in_base OR in_current
), segments AS (
    SELECT 'all' AS level, NULL AS segment, * FROM coded
    UNION ALL SELECT 'product_line', product_line_code, * FROM coded
    UNION ALL SELECT 'sku', sku, * FROM coded
), accounts AS (
    SELECT level, segment, account_id, coalesce(sum(net) FILTER (in_base), 0) AS b, coalesce(sum(net) FILTER (in_current), 0) AS c
    FROM segments GROUP BY ALL
), kinds AS (
    SELECT *, CASE WHEN b > 0 AND c <= 0 THEN 'lost' WHEN b <= 0 AND c > 0 THEN 'new' WHEN c < b THEN 'shrunk' WHEN c > b THEN 'grown' END AS kind
    FROM accounts
)
SELECT level, segment, sum(b), coalesce(sum(c - b) FILTER (kind = 'lost'), 0), coalesce(sum(c - b) FILTER (kind = 'shrunk'), 0),
    coalesce(sum(c - b) FILTER (kind = 'grown'), 0), coalesce(sum(c - b) FILTER (kind = 'new'), 0), sum(c),
    count(*) FILTER (kind = 'lost'), count(*) FILTER (kind = 'new')
FROM kinds GROUP BY ALL
