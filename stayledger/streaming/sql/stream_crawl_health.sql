-- The distinct pages by city and hour.
-- uses: checked_pages
SELECT city, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS window_start,
    count(*) AS n_pages, count(*) FILTER (NOT is_ok) AS n_bad,
    sum(if(is_ok, n_results, 0))::BIGINT AS n_results,
    count(*) FILTER (epoch_us(saved_at) - epoch_us(fetched_at) > 3600e6) AS n_late,
    n_bad / n_pages AS bad_share
FROM checked_pages GROUP BY 1, 2
