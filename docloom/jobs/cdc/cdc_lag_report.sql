WITH changes AS (
    SELECT source_table, CAST(arrived_at AS DATE) AS arrival_day, change_id, commit_no,
           (epoch_us(arrived_at) - epoch_us(committed_at)) / 1e6 AS lag, count(*) AS deliveries
    FROM change_log GROUP BY ALL
)
SELECT source_table, arrival_day, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS change_count,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds, max(commit_no) AS max_commit_no
FROM changes
GROUP BY source_table, arrival_day
