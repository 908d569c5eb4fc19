select
    __seq,
    product_id,
    epoch_ms(__ts_ms) as changed_at,
    lag(price) over (partition by product_id order by __ts_ms, __seq) as old_price,
    price as new_price,
    price / nullif(old_price, 0) as price_ratio
from products_raw
where not __deleted and product_id is not null and price is not null and __ts_ms is not null
qualify old_price <> price
