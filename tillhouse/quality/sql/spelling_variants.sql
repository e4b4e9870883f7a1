-- uses: landed_cells
WITH spellings AS (
    SELECT column_name, "text" AS spelling, count(*) AS row_count,
        lower(trim(regexp_replace("text", ' +', ' ', 'g'), ' ')) AS plain
    FROM landed_cells
    WHERE "text" IS NOT NULL AND column_name IN (
        'seller_email', 'supplier_name', 'store_name', 'store_city', 'product_name',
        'product_brand', 'product_category'
    )
    GROUP BY column_name, "text"
)
SELECT column_name, spelling, row_count,
    first_value(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS usual_spelling
FROM spellings
WINDOW alike AS (PARTITION BY column_name, plain)
QUALIFY count(*) OVER alike > 1
