WITH r AS (
WITH e AS (
  SELECT change_offset, CAST(decode(change_value) AS JSON) AS p FROM shop_changes
  WHERE topic = 'erp.INVENTORY.STOCK' AND change_value IS NOT NULL AND json_valid(decode(change_value))
), i AS (
  SELECT change_offset, p->>'op' AS op, CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END AS img,
         CAST(p->'source'->>'scn' AS BIGINT) AS scn FROM e
), h AS (
  SELECT change_offset, op, scn, img->>'SKU' AS sku, hex(from_base64(img->>'ID')) AS id_hex,
         hex(from_base64(img->>'QTY')) AS qty_hex FROM i
)
SELECT change_offset, op,
       CAST(CAST(('0x' || id_hex) AS HUGEINT) - CASE WHEN left(id_hex, 1) >= '8'
            THEN CAST(pow(2, 4 * length(id_hex)) AS HUGEINT) ELSE 0 END AS BIGINT) AS stock_id,
       CAST((CAST(('0x' || qty_hex) AS HUGEINT) - CASE WHEN left(qty_hex, 1) >= '8'
            THEN CAST(pow(2, 4 * length(qty_hex)) AS HUGEINT) ELSE 0 END) / 100 AS DECIMAL(38,2)) AS qty,
       sku, scn
FROM h
), l AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY scn DESC) = 1
)
SELECT stock_id, qty, sku, scn AS last_scn FROM l WHERE op <> 'd'
