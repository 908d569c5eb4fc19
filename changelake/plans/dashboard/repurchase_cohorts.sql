with placed as (
    select *, date_trunc('week', min(created_at) over (partition by user_id))::date as cohort_week
    from priced_orders
    where order_id is not null and user_id is not null and created_at is not null
), cohorts as (
    select cohort_week, count(distinct user_id) as cohort_size from placed group by all
)
select
    cohort_week,
    ((created_at::date - cohort_week) // 7)::int as week_offset,
    cohort_size,
    count(distinct user_id) as active_users,
    count(distinct user_id) / cohort_size as retention,
    coalesce(sum(amount), 0)::double as revenue
from placed
join cohorts using (cohort_week)
group by 1, 2, 3
