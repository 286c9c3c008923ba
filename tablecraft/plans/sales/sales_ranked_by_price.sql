SELECT unique_id,
    row_number() OVER (
        ORDER BY if(isnan(sale_price), NULL, sale_price) DESC NULLS LAST,
            sale_date NULLS LAST, unique_id
    ) AS sort_position,
    sale_price, sale_date
FROM property_sales
