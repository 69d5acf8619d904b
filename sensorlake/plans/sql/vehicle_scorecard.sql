-- All vehicles ranked by their share of speeding and high rpm.
WITH moving AS (
    SELECT veh_id, speed_kmh > 80 AS fast, engine_rpm > 3500 AS revving,
        speed_kmh > speed_limit_kmh AND speed_limit_kmh > 0 AS over_limit,
        coalesce(fast OR revving OR over_limit, false)::INTEGER AS risky
    FROM history WHERE veh_id IS NOT NULL AND speed_kmh > 0
)
SELECT veh_id, count(*) AS moving_samples, count(*) FILTER (fast) / count(*) AS speeding_share,
    count(*) FILTER (revving) / count(*) AS high_rpm_share,
    count(*) FILTER (over_limit) / count(*) AS over_limit_share,
    sum(risky) / count(*) AS risk_share,
    rank() OVER (ORDER BY risk_share DESC) AS risk_rank,
    risk_share / (SELECT nullif(avg(risky), 0) FROM moving) AS versus_fleet
FROM moving GROUP BY veh_id
