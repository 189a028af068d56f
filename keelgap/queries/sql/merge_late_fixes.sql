SELECT *, 'kept' AS origin FROM fixes ANTI JOIN late_fixes USING (fix_id)
UNION ALL
SELECT * EXCLUDE (delivery_id, delivered_at, withdrawn),
       if(fix_id IN (SELECT fix_id FROM fixes), 'replaced', 'inserted')
FROM (SELECT * FROM late_fixes
      QUALIFY row_number() OVER (PARTITION BY fix_id ORDER BY delivery_id DESC) = 1)
WHERE NOT withdrawn
