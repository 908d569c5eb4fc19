with ranked as (
    select
        *,
        row_number() over (partition by category order by revenue desc nulls last, product_id)::int as category_rank,
        row_number() over (order by revenue desc nulls last, product_id)::int as place
    from fct_product_sales
)
select product_id, product_name, category, revenue, category_rank, if(place <= 10, place, null) as overall_rank
from ranked
where category_rank <= 10
