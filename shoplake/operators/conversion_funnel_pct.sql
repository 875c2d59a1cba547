-- Daily funnel over staged sessions (every redelivered click counted), stated over the
-- raw click messages (DuckDB dialect).  Means and percentages are rounded half up from
-- exact integer totals.
with decoded as (
    select
        case when json_type(j, '$.event_id') = 'VARCHAR' then j ->> 'event_id' end as event_id,
        case when json_type(j, '$.session_id') = 'VARCHAR' then j ->> 'session_id' end as session_id,
        case when json_type(j, '$.user_id') in ('BIGINT', 'UBIGINT') then (j ->> 'user_id')::bigint end as user_id,
        j ->> 'event_type' as event_type,
        j ->> 'device' as device,
        j ->> 'browser' as browser,
        j ->> 'timestamp' as ts_text
    from (
        select *, case when json_valid(value) and json_type(value::json) = 'OBJECT' then value::json end as j
        from click_feed
    )
),
staged as (
    select session_id, user_id, lower(trim(event_type, ' ')) as event_type, lower(trim(device, ' ')) as device,
        browser,
        case when regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
             then try_cast(replace(ts_text, 'T', ' ') as timestamp) end as event_ts
    from decoded
    where event_id is not null and session_id is not null and ts_text is not null
),
sessions as (
    select session_id, user_id, device, browser,
        min(event_ts) as session_start,
        epoch_us(max(event_ts)) - epoch_us(min(event_ts)) as micros,
        count(*) as event_count,
        count(*) filter (where event_type = 'add_to_cart') as carts,
        count(*) filter (where event_type = 'purchase') as purchases
    from staged
    where event_ts is not null
    group by all
),
daily as (
    select session_start::date as session_date,
        count(*)::bigint as n,
        count(*) filter (where carts > 0) as cart,
        count(*) filter (where purchases > 0) as conv,
        sum(micros)::hugeint as micros,
        sum(event_count)::hugeint as events
    from sessions
    group by 1
)
select session_date,
    n as total_sessions,
    cart::bigint as sessions_with_cart,
    conv::bigint as converted_sessions,
    (((2 * micros * 100 + n * 60000000) // (2 * n * 60000000))::decimal(18, 0) / 100)::decimal(8, 2) as avg_session_min,
    (((2 * events * 100 + n) // (2 * n))::decimal(18, 0) / 100)::decimal(8, 2) as avg_events_per_session,
    (((2 * cart * 10000 + n) // (2 * n))::decimal(18, 0) / 100)::decimal(6, 2) as cart_rate_pct,
    (((2 * conv * 10000 + n) // (2 * n))::decimal(18, 0) / 100)::decimal(6, 2) as conversion_rate_pct
from daily
