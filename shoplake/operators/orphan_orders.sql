-- Staged order rows whose user id matches no staged user (a user of the latest extract
-- view whose stored e-mail has a valid shape), stated over the raw tables (DuckDB dialect).
with users_now as (
    select * from (
        select *, row_number() over (partition by user_id order by extracted_at desc) as rn
        from user_records
    ) where rn = 1
),
staged_users as (
    select user_id from users_now
    where user_id is not null
      and regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
),
decoded as (
    select
        case when json_type(j, '$.order_id') = 'VARCHAR' then j ->> 'order_id' end as order_id,
        case when json_type(j, '$.user_id') in ('BIGINT', 'UBIGINT') then (j ->> 'user_id')::bigint end as user_id,
        case when json_type(j, '$.total_amt') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (j ->> 'total_amt')::double end as total_amt
    from (
        select *, case when json_valid(value) and json_type(value::json) = 'OBJECT' then value::json end as j
        from order_feed
    )
)
select order_id, user_id
from decoded o
where order_id is not null and user_id is not null and total_amt > 0
  and not exists (select 1 from staged_users u where u.user_id = o.user_id)
