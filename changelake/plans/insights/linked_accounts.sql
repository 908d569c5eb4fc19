with recursive emails as (
    select distinct
        user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as email
    from users_raw
    where user_id is not null
), reaches (user_id, other) as (
    select user_id, user_id from emails
    union
    select r.user_id, b.user_id
    from reaches r
    join emails a on a.user_id = r.other
    join emails b on b.email = a.email and b.email <> ''
)
select user_id, min(other) as group_id, count(distinct other) as group_size from reaches group by user_id
