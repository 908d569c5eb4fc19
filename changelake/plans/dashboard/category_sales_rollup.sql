with sold as (
    select category, date_trunc('week', i.created_at)::date as week_start, order_id, quantity, amount
    from priced_items i
    join stg_products using (product_id)
)
select
    ['category_week', 'category', 'week', 'total'][grouping(category, week_start) + 1] as level,
    category,
    week_start,
    count(distinct order_id) as order_count,
    coalesce(sum(quantity), 0)::bigint as units_sold,
    coalesce(sum(amount), 0)::double as revenue
from sold
group by cube (category, week_start)
