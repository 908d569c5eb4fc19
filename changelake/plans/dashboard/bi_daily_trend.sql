with calendar as (
    select unnest(generate_series(min(order_date), max(order_date), interval 1 day))::date as order_date
    from fct_daily_sales
)
select
    order_date,
    coalesce(order_count, 0) as order_count,
    coalesce(revenue, 0) as revenue,
    avg(coalesce(revenue, 0)) over (order by order_date rows 6 preceding) as revenue_avg_7d
from calendar
left join fct_daily_sales using (order_date)
