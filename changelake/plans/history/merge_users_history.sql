with moments as (
    select distinct on (user_id, __ts_ms) *, json_array(email, full_name)::varchar as state
    from all_changes
    where table_name = 'users' and stage < 2 and user_id is not null and __ts_ms is not null
    order by user_id, __ts_ms, stage desc, place desc
), bounds as (
    select *
    from moments
    window along as (partition by user_id order by __ts_ms)
    qualify __deleted or lag(__deleted, 1, true) over along or state <> lag(state) over along
), periods as (
    select *, epoch_ms(lead(__ts_ms) over (partition by user_id order by __ts_ms)) as valid_to from bounds
)
select user_id, email, full_name, epoch_ms(__ts_ms) as valid_from, valid_to
from periods
where not __deleted
