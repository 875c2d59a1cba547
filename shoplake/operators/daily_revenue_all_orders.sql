-- Revenue per order date over every staged order row (all statuses, every version),
-- with non-completed revenue apart, stated over the raw order messages (DuckDB dialect).
with decoded as (
    select
        case when json_type(j, '$.order_id') = 'VARCHAR' then j ->> 'order_id' end as order_id,
        case when json_type(j, '$.user_id') in ('BIGINT', 'UBIGINT') then (j ->> 'user_id')::bigint end as user_id,
        j ->> 'status' as status,
        case when json_type(j, '$.total_amt') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (j ->> 'total_amt')::double end as total_amt,
        j ->> 'created_at' as created_at
    from (
        select *, case when json_valid(value) and json_type(value::json) = 'OBJECT' then value::json end as j
        from order_feed
    )
),
staged as (
    select order_id, user_id, lower(trim(status, ' ')) as status,
        round(total_amt::decimal(18, 6), 2)::decimal(12, 2) as total_amt,
        case when regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
             then try_cast(replace(created_at, 'T', ' ') as timestamp) end::date as order_date
    from decoded
    where order_id is not null and user_id is not null and total_amt > 0
)
select
    order_date,
    count(*)::bigint as order_count,
    sum(total_amt)::decimal(15, 2) as gross_revenue,
    -- exact mean, rounded half up in whole cents (all totals are positive here)
    (((2 * sum((total_amt * 100)::bigint) + count(total_amt)) // (2 * count(total_amt)))::decimal(18, 0)
        / 100)::decimal(10, 2) as avg_order_value,
    count(distinct user_id)::bigint as unique_customers,
    coalesce(sum(case when not coalesce(status in ('confirmed', 'shipped', 'delivered'), false)
                      then total_amt end), 0)::decimal(15, 2) as cancelled_revenue
from staged
group by 1
