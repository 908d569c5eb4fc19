with files as (
    select *, count(*) filter (malformed) over (order by table_no, object_name) as failures_so_far
    from lake_files
    where pending
)
select
    object_name,
    table_name,
    case
        when failures_so_far = 0 then 'LOADED'
        when failures_so_far = 1 and malformed then 'FAILED'
        else 'NOT_REACHED'
    end as outcome,
    if(outcome = 'LOADED', events, 0) as rows_loaded
from files
