SELECT ticker, year, count(*) AS n_returns, 252 * avg(daily_return) AS annual_return,
       sqrt(252) * stddev_samp(daily_return) AS annual_volatility,
       CASE WHEN min(daily_return) < max(daily_return) THEN annual_return / annual_volatility END
           AS sharpe_ratio,
       list_sort(list(daily_return))[(n_returns + 19) // 20] AS value_at_risk,
       list_avg(list_sort(list(daily_return))[:(n_returns + 19) // 20]) AS expected_shortfall
FROM usable
GROUP BY ticker, year
HAVING count(*) >= 20
